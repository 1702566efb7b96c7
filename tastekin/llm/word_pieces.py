"""Linear-time token counting for greedy longest-match WordPiece (Song et al., 2021).

Naive longest match backtracks after every piece, which is quadratic in the worst case. Instead,
each node of the vocabulary trie stores the precomputed result of backtracking: the number of pieces
emitted (failure pops) and the node for the remaining suffix (failure link). Each character is
therefore read only once.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

from tastekin.llm.inputs import resolve_vocabulary_path

WORD_START = " "
ROOT, NO_NODE = 0, -1


def read_word_pieces(vocabulary: str) -> list[str]:
    """Read the pieces in a vocabulary file, prefixing word-initial pieces with ``WORD_START``.

    A ``.model`` file is loaded as a SentencePiece model. Any other file must list one piece per
    line, with a ``##`` prefix on continuation pieces.
    """
    path = resolve_vocabulary_path(vocabulary)
    if path.suffix != ".model":
        lines = filter(None, path.read_text(encoding="utf-8").split("\n"))
        return [
            line[2:] if line.startswith("##") else WORD_START + line for line in lines
        ]
    model = SentencePieceProcessor(model_file=str(path))
    return [
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", WORD_START)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]


@dataclass(frozen=True)
class Automaton:
    """A trie of word pieces with failure links, stored as three lists indexed by node.

    Attributes:
        children: mapping from the next character to the child node.
        failure: the fallback node when no child matches, or ``NO_NODE`` if there is none.
        pops: the number of pieces emitted when the failure link is followed.
    """

    children: list[dict[str, int]]
    failure: list[int]
    pops: list[int]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> "Automaton":
        """Build the trie, then compute its failure links in breadth-first order."""
        children, terminal_nodes = [{}], set()
        for piece in filter(None, pieces):
            node = ROOT
            for character in piece:
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        automaton = cls(children, [NO_NODE] * len(children), [0] * len(children))
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                if node in terminal_nodes:
                    link = ROOT, 1
                else:
                    link = automaton._read(
                        character, automaton.failure[parent], automaton.pops[parent]
                    )
                automaton.failure[node], automaton.pops[node] = link
                queue.append(node)
        return automaton

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if longest match cannot tokenize it."""
        node, num_pieces = self._read(WORD_START + word, ROOT, 0)
        while node > ROOT:
            node, num_pieces = self.failure[node], num_pieces + self.pops[node]
        return num_pieces if node == ROOT else 0

    def _read(self, characters: str, node: int, num_pieces: int) -> tuple[int, int]:
        """Consume ``characters`` from ``node`` and return the final node and updated piece count."""
        children = self.children
        failure = self.failure
        pops = self.pops
        for character in characters:
            while node != NO_NODE and character not in children[node]:
                node, num_pieces = failure[node], num_pieces + pops[node]
            if node == NO_NODE:
                break
            node = children[node][character]
        return node, num_pieces
