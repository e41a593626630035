"""Aligning the tokens of two tokenizers by the bytes that they cover."""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.store import stored
from adpulse.llm.tokens import Recent, TokenCoder, byte_letters, gather, grouped, split_words, vocabulary_file

PIECES = "piece_bpe_32k.model"
_COUNTS = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
#: Words of those met last that a worker keeps aligned, and new ones aligned at a time: about 100 MB.
_KEPT, _AT_ONCE = 100_000, 10_000
#: Texts are aligned in groups of about so many bytes.
_GROUP_CHARS = 3_000_000
#: Aligned documents whose links are looked up together.
_ROWS = 1000
#: Distinct irregular links that a task holds before it adds them up.
_HELD = 2_000_000


class TokenAligner:
    """Aligns a byte-level vocabulary A with a sentencepiece vocabulary B, word by word.

    No token of either crosses the start of a word, so the groups of a text are
    those of its words. Wherever tokens of both end at the same byte, a group
    ends, and its last A and last B token are linked. A link is a number: the A
    id where B has a token of the same bytes and that is the linked one, else
    ``a_size + a * b_size + b``.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = TokenCoder(a_path, plain=True, kept=_KEPT), SentencePieceProcessor(model_file=b_path)
        to_byte = {letter: byte for byte, letter in byte_letters().items()}
        tokens = self._a.tokens()
        self._a_bytes = [bytes(to_byte.get(c, 0) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)]
        b = self._b
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        usual = {x: i for i, x in enumerate(self._b_bytes) if not (b.is_byte(i) or b.is_control(i) or b.is_unknown(i))}
        if any(" " in x.decode().lstrip(" ") for x in usual):
            raise ValueError("a token of the sentencepiece vocabulary joins words")
        #: For every A id the B id of the same bytes, or -1.
        self.same = np.array([usual.get(x, -1) for x in self._a_bytes], dtype="i8")
        self.a_size, self.b_size = len(self._a_bytes), len(self._b_bytes)
        self.link_type = np.dtype("<u4" if self.a_size * (self.b_size + 1) < 2**32 else "<u8")
        self._words = Recent(_KEPT)

    def b_ids(self, links: np.ndarray) -> np.ndarray:
        """The B id of each link."""
        links = links.astype("i8")
        regular = links < self.a_size
        return np.where(regular, self.same[np.where(regular, links, 0)], (links - self.a_size) % self.b_size)

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links`` of each text, which follows a space."""
        split = split_words(texts, after_space=True)
        words = split.flatten().dictionary_encode()
        at = words.indices.to_numpy().astype("i8")
        counts = pc.list_value_length(split).to_numpy().astype("i8")
        ends = counts.cumsum()
        first = ends - counts
        n_a, n_b, links, groups = zip(*self._words.values(words.dictionary.to_pylist(), self._in_parts))
        usable = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        usable &= np.minimum.reduceat(np.array(n_a)[at], first) > 0
        sizes = np.fromiter(map(len, links), dtype="i8", count=len(links)) // self.link_type.itemsize
        flat = gather(np.frombuffer(b"".join(links), dtype=self.link_type), (sizes.cumsum() - sizes)[at], sizes[at])
        n_links = np.add.reduceat(sizes[at], first)
        to = n_links.cumsum()
        order = at.tolist()
        rows = list(zip(usable.tolist(), first.tolist(), ends.tolist(), (to - n_links).tolist(), to.tolist()))
        return pa.record_batch([
            np.add.reduceat(np.array(n_a)[at], first) * usable, np.add.reduceat(np.array(n_b)[at], first) * usable, n_links * usable,
            pa.array([hashlib.sha256(b"".join([groups[w] for w in order[i:j]])[:-1]).hexdigest() if ok else "" for ok, i, j, _, _ in rows]),
            pa.array([flat[i:j].tobytes() if ok else b"" for ok, _, _, i, j in rows], pa.binary()),
        ], ["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    def _in_parts(self, words: list[str]) -> list[tuple[int, int, bytes, bytes]]:
        return [found for i in range(0, len(words), _AT_ONCE) for found in self._learn(words[i : i + _AT_ONCE])]

    def _learn(self, words: list[str]) -> list[tuple[int, int, bytes, bytes]]:
        """Numbers of A and B tokens, links and written groups of each word; no tokens if bytes are lost."""
        a_ids = [np.frombuffer(x, dtype="<u4").tolist() for x in self._a.new_words(words)]
        b_ids = self._b.encode(words, num_threads=1)
        if "" in words:
            # A lone space; an empty text would have no tokens.
            b_ids[words.index("")] = [self._b.piece_to_id("▁")]
        a_bytes, b_bytes = self._a_bytes, self._b_bytes
        for i, word in enumerate(words):
            want = b" " + word.encode()
            if b"".join([a_bytes[t] for t in a_ids[i]]) != want or b"".join([b_bytes[t] for t in b_ids[i]]) != want:
                a_ids[i] = b_ids[i] = []
        a, b = (np.array([t for ids in all_ids for t in ids], dtype="i8") for all_ids in (a_ids, b_ids))
        n_a, n_b = ([len(ids) for ids in all_ids] for all_ids in (a_ids, b_ids))
        if not len(a):
            return [(0, 0, b"", b"")] * len(words)
        a_ends = np.array([len(x) for x in a_bytes])[a].cumsum()
        b_ends = np.array([len(x) for x in b_bytes])[b].cumsum()
        a_last, b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        linked_a, linked_b = a[a_last], b[b_last]
        links = np.where(self.same[linked_a] == linked_b, linked_a, self.a_size + linked_a * self.b_size + linked_b).astype(self.link_type).tobytes()
        # All A tokens of a group are written before its B tokens.
        a_group, b_group = a_last.cumsum() - a_last, b_last.cumsum() - b_last
        places = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a_group, b_group])))
        written = [b"%d|" % t if end else b"%d," % t for t, end in zip(a.tolist(), a_last.tolist())]
        written += [b"%d;" % t if end else b"%d," % t for t, end in zip(b.tolist(), b_last.tolist())]
        written = [written[i] for i in places.tolist()]
        group_ends = np.concatenate([[0], a_last.cumsum()])
        found, i, done = [], 0, 0
        for x, y in zip(n_a, n_b):
            start, stop = group_ends[i] * self.link_type.itemsize, group_ends[i + x] * self.link_type.itemsize
            found.append((x, y, links[start:stop], b"".join(written[done : done + x + y])))
            i, done = i + x, done + x + y
        return found


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> TokenAligner:
    """The worker's aligner for two vocabulary files, made once per process."""
    return TokenAligner(a_path, b_path)


def _added_up(links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(links, return_inverse=True)
    return found, np.bincount(place, weights=counts, minlength=len(found)).astype("i8")


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Align the tokens of every document (``doc_id``, ``text``) and rate its links by all of them.

    Each text follows a space. Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links as frequent as the most frequent
    of their B token), ``count_sum`` (how frequent the links are, added up) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Links between tokens of the same bytes, nearly all, are counted by A id in a
    vector per task; only the others are counted as pairs. Of two linked tokens
    the bytes of one end those of the other, so there are at most as many links
    as the tokens of both vocabularies have bytes, and every task can hold the
    table of all counts.

    Null and empty texts, and those that a vocabulary cannot give back byte for
    byte, have no tokens: zeros and an empty hash. Rows with null or repeated
    ids are documents of their own. An empty table gives an empty one.
    """
    files = vocabulary_file(a_path), vocabulary_file(b_path, PIECES)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                ids.append(batch.column(0))
                yield batch.column(1)

        left, align = pa.array([], pa.int64()), aligner(*files).align
        gc.disable()  # As in TokenCoder: nothing here forms cycles.
        for group in grouped(texts(), _GROUP_CHARS):
            left = pa.concat_arrays([left, *ids])
            ids.clear()
            found = align(group)
            yield pa.record_batch([left[: len(group)], *found.columns], ["doc_id", *found.schema.names])
            left = left.slice(len(group))
        gc.enable()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(*files)
        regular = np.zeros(tokens.a_size, dtype="i8")
        others, counts, held = np.zeros(0, dtype=tokens.link_type), np.zeros(0, dtype="i8"), []
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            links = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=tokens.link_type)
            regular += np.bincount(links[links < tokens.a_size], minlength=tokens.a_size)
            held.append(links[links >= tokens.a_size])
            if sum(map(len, held)) > _HELD:
                others, counts = _added_up(np.concatenate([others, *held]), np.concatenate([counts, np.ones(sum(map(len, held)), dtype="i8")]))
                held = []
        others, counts = _added_up(np.concatenate([others, *held]), np.concatenate([counts, np.ones(sum(map(len, held)), dtype="i8")]))
        used = np.flatnonzero(regular)
        links = np.concatenate([used, others.astype("i8")])
        yield pa.record_batch([links, tokens.b_ids(links), np.concatenate([regular[used], counts])], ["link", "b", "count"])

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, "doc_id long, " + _COUNTS), "aligned-documents")
    table = rows.select("links").mapInArrow(counted, "link long, b long, count long").groupBy("link", "b").agg(F.sum("count").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    table = table.select("link", "count", best.alias("best")).toArrow().sort_by("link")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("link", "count", "best")))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        tokens = aligner(*files)
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            column = batch.column(batch.schema.get_field_index("links"))
            flat = np.frombuffer(b"".join(column.to_pylist()), dtype=tokens.link_type)
            at = np.searchsorted(links, flat)
            ends = pc.binary_length(column).to_numpy().astype("i8").cumsum() // tokens.link_type.itemsize
            sums = [np.diff(np.concatenate([[0], x[at].cumsum()])[np.concatenate([[0], ends])]) for x in (best.astype("i8"), counts)]
            yield pa.record_batch([*batch.columns[:4], batch.column(3), *sums, batch.column(4)],
                                  ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return rows.mapInArrow(rated, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
