"""Token counts by greedy longest match, in one pass over each word's bytes.

A trie holds the vocabulary. Every node also knows, for the moment when no
edge fits the next byte, how many whole pieces the bytes read so far give
up and at which node the rest of them continues. Counting adds up these
numbers and never cuts a piece out of the text, and no byte is read twice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barpanel.llm.columns import with_text_columns

# Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED = 400_000


class LongestMatch:
    """The automaton of a vocabulary that holds every single byte."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        whole = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                nxt = self.edges[node].get(byte)
                if nxt is None:
                    nxt = self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    whole.append(False)
                node = nxt
            whole[node] = node > 0
        if len(self.edges[0]) < 256 or not all(whole[v] for v in self.edges[0].values()):
            raise ValueError("the vocabulary must hold all 256 single bytes")
        # The pieces given up on leaving a node, and the node where matching goes on.
        self.popped, self.fail = [0] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                queue.append(node)
                if whole[node]:
                    self.popped[node] = 1
                    continue
                count, at = self.popped[parent], self.fail[parent]
                while byte not in self.edges[at]:
                    count, at = count + self.popped[at], self.fail[at]
                self.popped[node], self.fail[node] = count, self.edges[at][byte]

    def count(self, word: bytes) -> int:
        """Pieces of the word when each piece is the longest token that fits."""
        edges, popped, fail = self.edges, self.popped, self.fail
        node = total = 0
        for byte in word:
            while (nxt := edges[node].get(byte)) is None:
                total += popped[node]
                node = fail[node]
            node = nxt
        while node:
            total += popped[node]
            node = fail[node]
        return total


class _Counts(dict):
    def __init__(self, model: LongestMatch):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = self.model.count(b" " + word)
        return n


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` (both long) to every row.

    Words are separated by ASCII white space; each is matched with one blank in
    front, as vocabularies with word-initial pieces store it. Null and empty
    texts have 0 of both. Repeated rows are counted each; input columns named
    like a result column are replaced.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]
    model = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    def start():
        counts = _Counts(model.value)

        def run(texts):
            words = [t.split() if t else [] for t in texts]
            return [len(w) for w in words], [sum(map(counts.__getitem__, w)) for w in words]

        return run

    return with_text_columns(docs, text, fields, start)
