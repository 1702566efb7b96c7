"""Small test corpora. All texts and vectors are synthetic."""

import random
import re

import numpy as np

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
SYLLABLES = "an Be ci dö el Fu ga hé ix jo ku 語 mo ni ou pa ß".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two\tWORDS",
    "no\u00a0break\u2003here\x1c\x85 nul\x00byte",
    "e\u0301 \u0301 İSTANBUL ΟΔΟΣ 🙂🙂 <|endoftext|> it's 2024",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_duplicate_texts(seed):
    """Generate exact and near duplicates, shared passages and repetitive texts, by random ID."""
    rng = random.Random(seed)
    passage = generate_text(seed, 70).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 700,
        "ab " * 300,
        "\x00" * 250,
        generate_text(seed + 1, 23) * 3,
    ]
    for i in range(40):
        start = rng.randrange(40)
        separator = rng.choice([" ", " ", "\n", "  "])
        excerpt = separator.join(passage[start : start + rng.randint(8, 40)])
        prefix, suffix = (
            generate_text(rng.random(), rng.randint(0, 30)) for _ in range(2)
        )
        texts.append(f"{prefix} {excerpt} {suffix}".strip())
        if i % 5 == 0:
            texts += [texts[-1], texts[-1].replace("a", "x", 1)]
    texts.append(
        f"{generate_text(seed + 2, 15_000)} {' '.join(passage)} {generate_text(seed + 2, 600)}"
    )
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def create_dirty_documents_df(spark, texts):
    """Create documents plus rows to be ignored: a null ID, duplicates and conflicting texts."""
    rows = list(texts.items())
    duplicates = rows[:10] + [
        (doc_id, "\U0010ffff") for doc_id, text in rows[:10] if text is not None
    ]
    return create_df(
        spark, [(None, rows[-1][1]), *duplicates, *rows], DOCUMENT_SCHEMA
    ).repartition(3)


def make_invalid_vectors(dimension):
    ones = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *ones],
        [np.nan, *ones],
        [np.inf, *ones],
        ones,
    ]
