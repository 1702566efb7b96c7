"""Format chats as prefix trees, so that conversations share the tokens of common leading turns.

Sorting conversations by their turns gives a depth-first traversal of their prefix tree. A task
therefore streams through sorted conversations, and each adds only the turns it does not share with
the previous one. Position ids and attention spans let a model see each conversation in isolation.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastekin.kernels.arrays import split
from tastekin.llm.chat_template import (
    ChatTokenizer,
    parse_conversation,
    read_token_ranks,
    unescape,
)
from tastekin.llm.frames import stored
from tastekin.scaling.skew import attach

LEARNED_ROLE = "assistant"
SHARD_BYTES_PER_TOKEN = 8
BYTES_PER_TURN = 16
# Fraction of a shared turn's cost that is saved: it is tokenized once, but every copy is still read.
SHARING_SAVES = 0.6
ROWS_PER_BATCH = 64

_SPAN = {"start": pa.int32(), "end": pa.int32()}
_TURN = _SPAN | {"sharers": pa.int32(), "ancestors": pa.list_(pa.struct(_SPAN))}
_TREES = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "turns": pa.list_(pa.struct(_TURN)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_turn": pa.int32()})
        ),
    }
)
_READ_BACK = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def build_prefix_trees(
    turns_df: DataFrame, vocabulary: str, max_tokens: int = 16384
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    Returns:
        tree_id: the smallest id among the tree's conversations.
        token_ids: each distinct turn once, in depth-first order, encoded with the ``.tiktoken``
            file ``vocabulary``.
        position_ids: each token's position within its own conversations.
        loss_mask: whether the token is part of an assistant's text.
        turns: each turn's span, the number of conversations sharing it (``sharers``, its loss
            weight), and the spans of its ``ancestors``. A token attends to those spans, and
            causally within its own turn.
        conversations: each ``conv_id`` with the index of its ``last_turn``.

    Conversations with the same first turn are split across as many trees as ``max_tokens``
    requires. A conversation is never truncated, so a longer one produces an oversized tree. One
    with a unique first turn is formatted in the partition where its turns were grouped, so its
    text is shuffled only once.

    Null roles and texts are treated as empty. Rows are ordered by turn with nulls last, then by
    role and text, and a duplicate row counts as an additional turn. Rows with a null ``conv_id``
    are dropped. Other columns are ignored, and empty input produces empty output.
    """
    turns_df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "CAST(conv_id AS BIGINT)",
        "turn",
        "make_valid_utf8(ifnull(role, '')) AS role",
        "make_valid_utf8(ifnull(text, '')) AS text",
    )
    shards_df = stored(
        _assign_shards(turns_df, SHARD_BYTES_PER_TOKEN * max_tokens), "shards"
    )
    joined_df = turns_df.join(shards_df, "conv_id", "left")
    standalone_df = _collect_turns(
        joined_df.where("shard IS NULL").withColumn("shard", F.xxhash64("conv_id"))
    )
    shared_prefix_df = _collect_turns(
        joined_df.where("shard IS NOT NULL").repartition("shard")
    )
    ranks = turns_df.sparkSession.sparkContext.broadcast(read_token_ranks(vocabulary))

    def build_trees(conversations_df: DataFrame) -> DataFrame:
        return conversations_df.mapInArrow(
            lambda batches: _to_record_batches(
                _build_tree_rows(batches, ranks, max_tokens), _TREES
            ),
            from_arrow_schema(_TREES),
        )

    # Union last: any earlier, and the two branches would not reuse the join's shuffle.
    return build_trees(standalone_df).union(
        build_trees(shared_prefix_df.sortWithinPartitions("shard", "turns", "conv_id"))
    )


def decode_prefix_trees(trees_df: DataFrame, vocabulary: str) -> DataFrame:
    """Reconstruct each conversation from the attention spans produced by ``build_prefix_trees``.

    Returns ``conv_id``, ``tree_id``, the ``formatted`` text as a model sees it, the ``turns``
    parsed from that text, and the unescaped ``loss_text`` selected by the loss mask.
    """
    ranks = trees_df.sparkSession.sparkContext.broadcast(read_token_ranks(vocabulary))
    return trees_df.drop("position_ids").mapInArrow(
        lambda batches: _to_record_batches(
            _decode_tree_rows(batches, ranks), _READ_BACK
        ),
        from_arrow_schema(_READ_BACK),
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    """Group by ``conv_id`` and ``shard``, collecting ordered ``turns`` as role and text pairs."""
    sorted_turns_expr = (
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text)))"
    )
    turns_col = F.expr(
        f"transform({sorted_turns_expr}, row -> array(row.role, row.text)) AS turns"
    )
    return turns_df.groupBy("conv_id", "shard").agg(turns_col)


def _assign_shards(turns_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each ``conv_id`` a ``shard``, colocating those with the same first turn if they fit.

    Where the conversations with some prefix exceed ``shard_bytes``, the subtrees below the longest
    such prefix are hash-partitioned across as many shards as needed, and identical conversations
    are partitioned by id. A conversation is omitted if no other shares its first turn, or that
    longest prefix.
    """
    hashed_turns_df = turns_df.selectExpr(
        "conv_id",
        "turn",
        "xxhash64(role, text) AS content",
        f"octet_length(text) + {BYTES_PER_TURN} AS bytes",
    )
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy(F.asc_nulls_last("turn"), "content")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    prefixes_df = hashed_turns_df.withColumn(
        "depth", F.row_number().over(ordered_window)
    ).select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "content"))
        .over(cumulative_window)
        .alias("prefix"),
        F.coalesce(F.lead("content").over(ordered_window), F.xxhash64("conv_id")).alias(
            "branch"
        ),
        (
            F.sum("bytes").over(conv_window)
            - SHARING_SAVES * F.sum("bytes").over(cumulative_window)
        ).alias("load"),
    )
    prefix_stats_df = prefixes_df.groupBy("prefix").agg(
        F.ceil(F.sum("load") / shard_bytes).alias("shards"),
        F.expr("count(*) > 1 AS shared"),
        F.expr("min(depth) = 1 AS opens"),
    )
    split_points_df = attach(
        prefixes_df,
        prefix_stats_df.where("shards > 1 OR (opens AND shared)"),
        "prefix",
        "inner",
    )
    shard_expr = "max_by(if(shared, xxhash64(prefix, pmod(branch, shards)), NULL), depth) AS shard"
    return split_points_df.groupBy("conv_id").agg(F.expr(shard_expr)).dropna()


class _PrefixTree:
    """A prefix tree built from sorted conversations, so inserts only branch off the latest path."""

    def __init__(self):
        self.token_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.turns, self.conversations = [], []
        self._path = []

    def add(
        self,
        conv_id: int,
        num_shared: int,
        new_turns: list[tuple[list[int], list[bool]]],
    ) -> None:
        """Add a conversation that shares its first ``num_shared`` turns with the previous one."""
        del self._path[num_shared:]
        for ids, mask in new_turns:
            parent = self.turns[self._path[-1]] if self._path else None
            position = self.position_ids[parent["end"] - 1] + 1 if parent else 0
            ancestors = _attention_spans(parent) if parent else []
            span = {"start": len(self.token_ids), "end": len(self.token_ids) + len(ids)}
            self._path.append(len(self.turns))
            self.turns.append(span | {"sharers": 0, "ancestors": ancestors})
            self.token_ids += ids
            self.position_ids += range(position, position + len(ids))
            self.loss_mask += mask
        for turn_index in self._path:
            self.turns[turn_index]["sharers"] += 1
        self.conversations.append({"conv_id": conv_id, "last_turn": self._path[-1]})

    def row(self) -> dict:
        return vars(self) | {
            "tree_id": min(
                conversation["conv_id"] for conversation in self.conversations
            )
        }


def _attention_spans(turn: dict) -> list[dict]:
    """Return the spans of a turn and its ancestors, with adjacent spans merged."""
    spans, start = turn["ancestors"], turn["start"]
    if spans and spans[-1]["end"] == start:
        spans, start = spans[:-1], spans[-1]["start"]
    return [*spans, {"start": start, "end": turn["end"]}]


def _build_tree_rows(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, max_tokens: int
) -> Iterator[dict]:
    tokenizer = ChatTokenizer(ranks.value)
    tree = _PrefixTree()
    previous = {"shard": None, "turns": []}
    encoded_turns = []
    for conversation in chain.from_iterable(batch.to_pylist() for batch in batches):
        turn_pairs = zip(conversation["turns"], previous["turns"])
        num_shared = sum(
            1 for _ in takewhile(lambda pair: pair[0] == pair[1], turn_pairs)
        )
        encoded_turns[num_shared:] = [
            _encode(tokenizer, *turn) for turn in conversation["turns"][num_shared:]
        ]
        num_new_tokens = sum(len(ids) for ids, _ in encoded_turns[num_shared:])
        exceeds_limit = (
            num_new_tokens and len(tree.token_ids) + num_new_tokens > max_tokens
        )
        can_share_tree = num_shared and conversation["shard"] == previous["shard"]
        if tree.conversations and (exceeds_limit or not can_share_tree):
            yield tree.row()
            tree, num_shared = _PrefixTree(), 0
        tree.add(conversation["conv_id"], num_shared, encoded_turns[num_shared:])
        previous = conversation
    if tree.conversations:
        yield tree.row()


def _encode(
    tokenizer: ChatTokenizer, role: str, text: str
) -> tuple[list[int], list[bool]]:
    prefix, body, suffix = tokenizer.encode_turn(role, text)
    mask = (
        [False] * len(prefix)
        + [role == LEARNED_ROLE] * len(body)
        + [False] * len(suffix)
    )
    return prefix + body + suffix, mask


def _decode_tree_rows(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[dict]:
    tokenizer = ChatTokenizer(ranks.value)
    for batch in batches:
        trees = batch.select(["tree_id", "turns", "conversations"]).to_pylist()
        for tree, ids, mask in zip(
            trees, split(batch["token_ids"]), split(batch["loss_mask"])
        ):
            for conversation in tree["conversations"]:
                spans = _attention_spans(tree["turns"][conversation["last_turn"]])
                token_indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                formatted = tokenizer.decode(ids[token_indices].tolist())
                yield {
                    "conv_id": conversation["conv_id"],
                    "tree_id": tree["tree_id"],
                    "formatted": formatted,
                    "turns": parse_conversation(formatted),
                    "loss_text": unescape(
                        tokenizer.decode(
                            ids[token_indices[mask[token_indices]]].tolist()
                        )
                    ),
                }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(rows, ROWS_PER_BATCH)
    )
