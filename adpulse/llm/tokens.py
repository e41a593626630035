"""Token ids of whole texts from a public tokenizer file, quick on repeated words."""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k.json"
#: Parts of words that a worker keeps of those met last: about 10 MB.
KEPT = 300_000
_LONGEST_KEPT = 48
#: New parts that are encoded as one text.
_AT_ONCE = 50
#: Texts are split and encoded in groups of about so many characters.
GROUP_CHARS = 8_000_000
#: White space before a space: only there is the space not the start of a word.
_RUN = r"[\s\x0b\x1c-\x1f\x{85}\pZ] "
_WORD_START = re.compile(r"(?<=\S) ")

# Kinds of characters that tell where a byte-level vocabulary parts a text.
_SPACE, _BREAK, _LETTER, _DIGIT, _SIGN, _QUOTE, _SOLID, _UNSURE = range(8)


def _kinds() -> np.ndarray:
    """The kind of each character by its first byte; ``_UNSURE`` may be white space, ``_SOLID`` is anything else."""
    kinds = np.full(256, _SOLID, dtype="u1")
    kinds[[*range(32), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
    kinds[33:127] = _SIGN
    kinds[[ord(c) for c in "\t\n\r"]] = _BREAK
    kinds[ord(" ")], kinds[ord("'")] = _SPACE, _QUOTE
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    # Latin and Cyrillic letters: U+00C0 to U+027F, and U+0400 to U+047F.
    kinds[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC3, 0xCA), 0xD0, 0xD1]] = _LETTER
    return kinds


def _borders() -> np.ndarray:
    """Whether a part always ends between two kinds of characters, at 8 * first + second.

    A quote and letters may be one part, as in "it's".
    """
    border = np.zeros((8, 8), dtype=bool)
    solid = [_LETTER, _DIGIT, _SIGN, _QUOTE, _SOLID]
    border[np.ix_(solid, [_SPACE, _BREAK])] = True
    border[_BREAK, solid] = True
    border[_LETTER, [_DIGIT, _SIGN, _QUOTE]] = border[_DIGIT, [_LETTER, _SIGN, _QUOTE]] = True
    border[_SIGN, [_LETTER, _DIGIT]] = border[_QUOTE, _DIGIT] = True
    return border.ravel()


_KINDS, _BORDERS = _kinds(), _borders()
#: Parts that a byte-level vocabulary never cuts further before it merges bytes.
_PLAIN = r"\A(?: ?(?:[A-Za-zÀ-ÖØ-öø-ɿЀ-ѿ]+|[0-9]+|[!-/:-@\[-`{-~]+)|[ \t\n\r])\z"


def vocabulary_file(path: str | None = None, name: str = VOCABULARY) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names.

    The file must lie at the same path on every machine.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for the letters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Recent:
    """Values by key for the keys met last: between ``size`` and twice as many."""

    def __init__(self, size: int):
        self._size, self._new, self._old = size, {}, {}

    def values(self, keys: list[str], make: Callable[[list[str]], list]) -> list:
        """The value of each of these distinct keys; ``make`` gives those of all that are not kept."""
        new, old = self._new, self._old
        found = list(map(new.get, keys))
        missing = [i for i, value in enumerate(found) if value is None]
        unknown, places = [], []
        for i in missing:
            key = keys[i]
            value = old.get(key)
            if value is None:
                unknown.append(key)
                places.append(i)
            else:
                new[key] = found[i] = value
        made = make(unknown)
        new.update(zip(unknown, made))
        for i, value in zip(places, made):
            found[i] = value
        for key in unknown:
            if len(key) > _LONGEST_KEPT:
                del new[key]
        if len(new) > self._size:
            self._old, self._new = new, {}
        return found


def grouped(texts: Iterable[pa.Array], chars: int = GROUP_CHARS) -> Iterator[pa.Array]:
    """Text columns joined or cut into groups of about ``chars`` bytes, null texts as empty ones."""
    held, size = [], 0
    for column in texts:
        column = pc.fill_null(column.cast(pa.large_string()), "")
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).cumsum()
        start = 0
        while start < len(column):
            before = int(sizes[start - 1]) if start else 0
            end = min(int(np.searchsorted(sizes, before + chars - size)) + 1, len(column))
            held.append(column.slice(start, end - start))
            size += int(sizes[end - 1]) - before
            start = end
            if size >= chars:
                yield pa.concat_arrays(held)
                held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def split_words(texts: pa.Array, after_space: bool = False) -> pa.Array:
    """The words of each text, parted before every space that follows a character.

    The space itself is left out: each word but the first had one before it,
    and with ``after_space``, for texts that follow a space, the first too.
    """
    words = pc.split_pattern(texts, " ")
    runs = pc.match_substring_regex(texts, ("^ |" if after_space else "") + _RUN)
    if not pc.any(runs).as_py():
        return words
    rows = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
    order = np.arange(len(texts))
    order[rows] = len(texts) + np.arange(len(rows))
    parted = [_WORD_START.split(" " * after_space + t) for t in texts.take(pa.array(rows)).to_pylist()]
    apart = pa.array([[first[after_space:], *rest] for first, *rest in parted], words.type)
    return pa.concat_arrays([words, apart]).take(pa.array(order))


def split_parts(texts: pa.Array, whole: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Parts of texts that a byte-level vocabulary encodes independently, and how many each text has.

    Parts end where the kind of character changes, and a space belongs to what
    follows it. Where that is not sure, a part goes on. Texts marked in
    ``whole`` are one part. Texts must be large strings without nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype="i8")[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return texts[:0], np.zeros(len(texts), dtype="i8")
    data = np.frombuffer(texts.buffers()[2], dtype="u1")[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    kinds = _KINDS[data]
    # Later bytes of a character are of its kind.
    later = np.flatnonzero((data & 0xC0) == 0x80)
    for _ in range(3):
        kinds[later] = kinds[later - 1]
    times = later[(data[later - 1] == 0xC3) & ((data[later] & 0xDF) == 0x97)]  # The signs × and ÷ among the letters.
    kinds[times] = kinds[times - 1] = _SOLID
    filled = np.diff(bounds) > 0
    # The last white space before anything else is parted from what is before it.
    solid_next = np.zeros(len(data), dtype=bool)
    solid_next[:-1] = (kinds[1:] >= _LETTER) & (kinds[1:] <= _SOLID)
    solid_next[bounds[1:][filled] - 1] = False
    border = solid_next & (kinds <= _BREAK)
    border[1:] |= _BORDERS[kinds[:-1] * 8 + kinds[1:]]
    for i in np.flatnonzero(whole).tolist():
        border[bounds[i] : bounds[i + 1]] = False
    border[bounds[:-1][filled]] = True
    starts = np.flatnonzero(border)
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)) + offsets[0]), texts.buffers()[2]])
    return parts, np.diff(np.searchsorted(starts, bounds))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from ``starts`` on, one after the other."""
    ends = lengths.cumsum()
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and lengths of texts with ``end_id`` added to each text."""
    lengths = lengths + 1
    out = np.full(lengths.sum(), end_id, dtype="<u4")
    inside = np.ones(len(out), dtype=bool)
    inside[lengths.cumsum() - 1] = False
    out[inside] = ids
    return out, lengths


class TokenCoder:
    """Encodes texts with the ``tokenizers`` library, each distinct part of a word once.

    A byte-level vocabulary never merges letters with digits, signs or what is
    before a space, so the ids of a text are those of such parts. Texts for any
    other kind of vocabulary are encoded whole. With ``plain`` the strings of
    special tokens inside texts are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False, kept: int = KEPT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        self._special = [] if plain else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        by_words = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=True)
        self._by_words = self._tokenizer.normalizer is None and repr(self._tokenizer.pre_tokenizer) == repr(by_words)
        # The merges alone, without a search for parts; and a letter that none of them has, written as byte 0.
        self._merges, vocabulary, letters = Tokenizer(self._tokenizer.model), self._tokenizer.get_vocab(), byte_letters()
        merged = set("".join(t for t in vocabulary if len(t) > 1))
        alone = [letters[b] for b in range(9) if letters[b] in vocabulary and letters[b] not in merged]
        self._by_words = self._by_words and bool(alone)
        self._spelling = letters | {0: alone[0]} if alone else letters
        self._between = vocabulary[alone[0]] if alone else None
        # Known parts, how many ids each has, all these ids, and which parts were met of late.
        self._kept, self._parts = kept, pa.array([], pa.large_string())
        self._lengths, self._ids, self._met = np.zeros(0, dtype="i8"), np.zeros(0, dtype="<u4"), np.zeros(0, dtype=bool)

    def encode(self, texts: Iterable[pa.Array], chars: int = GROUP_CHARS, at_once: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a group of texts of about ``chars`` bytes, one after the other, and how many each text has.

        With ``at_once`` a group is encoded in parts of about so many bytes, which takes less memory.
        """
        for group in grouped(texts, chars):
            ids, lengths = zip(*map(self._coded, grouped([group], at_once or chars)))
            yield np.concatenate(ids), np.concatenate(lengths)

    def _coded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Nothing here forms cycles, and the collector would walk all new words again and again.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts) if self._by_words else self._whole(texts.to_pylist())
        finally:
            if collects:
                gc.enable()

    def tokens(self) -> dict[int, str]:
        """The token of each id, spelled in ``byte_letters``."""
        return {i: token for token, i in self._tokenizer.get_vocab().items()}

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype="<u4"), np.array([len(ids) for ids in found], dtype="i8")

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = np.zeros(len(texts), dtype=bool)
        for special in self._special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        parts, counts = split_parts(texts, whole)
        parts = parts.dictionary_encode()
        places = self._places(parts.dictionary)[parts.indices.to_numpy()]
        lengths = self._lengths[places]
        ids = gather(self._ids, (self._lengths.cumsum() - self._lengths)[places], lengths)
        self._forget()
        ends = np.append(0, lengths.cumsum())[np.append(0, counts.cumsum())]
        return ids, np.diff(ends)

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where each of these distinct parts is among the known ones; new ones are learnt."""
        places = pc.index_in(parts, value_set=self._parts).fill_null(-1).to_numpy().astype("i8")
        new = places < 0
        self._met[places[~new]] = True
        places[new] = len(self._parts) + np.arange(new.sum())
        unknown = parts.filter(pa.array(new))
        ids, lengths = self._learn(unknown)
        self._parts = pa.concat_arrays([self._parts, unknown])
        self._lengths, self._ids = np.concatenate([self._lengths, lengths]), np.concatenate([self._ids, ids])
        self._met = np.concatenate([self._met, np.ones(len(unknown), dtype=bool)])
        return places

    def _forget(self) -> None:
        """Drop long parts, and when there are many, those not met since this was last done."""
        keep = pc.binary_length(self._parts).to_numpy() <= _LONGEST_KEPT
        if many := len(keep) > self._kept:
            keep &= self._met
        if not keep.all():
            self._ids = gather(self._ids, (self._lengths.cumsum() - self._lengths)[keep], self._lengths[keep])
            self._parts, self._lengths, self._met = self._parts.filter(pa.array(keep)), self._lengths[keep], self._met[keep]
        if many:
            self._met[:] = False

    def new_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it, as little-endian unsigned 32-bit integers."""
        ids, lengths = self._encode(pa.array([" " + w for w in words], pa.large_string()))
        data, ends = ids.tobytes(), (lengths.cumsum() * 4).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these parts, one after the other, and how many each has."""
        plain = pc.match_substring_regex(parts, _PLAIN)
        ids, lengths = self._merged(parts.filter(plain))
        others = [self._tokenizer.encode(p, add_special_tokens=False).ids for p in parts.filter(pc.invert(plain)).to_pylist()]
        if not others:
            return ids, lengths
        ids = np.concatenate([ids, np.array([i for found in others for i in found], dtype="<u4")])
        lengths = np.concatenate([lengths, np.array([len(found) for found in others], dtype="i8")])
        order = np.argsort(np.argsort(pc.invert(plain).to_numpy(zero_copy_only=False), kind="stable"))
        return gather(ids, (lengths.cumsum() - lengths)[order], lengths[order]), lengths[order]

    def _merged(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain parts, many encoded at once with a letter between them that merges with no other."""
        bounds = pa.array(np.append(np.arange(0, len(parts), _AT_ONCE), len(parts)), pa.int64())
        joined = pc.binary_join(pa.LargeListArray.from_arrays(bounds, parts), pa.scalar("\0", pa.large_string())).to_pylist()
        # Bytes as Latin-1 characters, each replaced by the letter that stands for it.
        spelled = [(text + "\0").encode().decode("latin-1").translate(self._spelling) for text in joined]
        found = [np.array(e.ids, dtype="<u4") for e in self._merges.encode_batch_fast(spelled, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, dtype="<u4"), *found])
        between = ids == self._between
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1) - 1


@lru_cache(maxsize=1)
def coder(path: str, kept: int = KEPT) -> TokenCoder:
    """The worker's coder for a vocabulary file, made once per process."""
    return TokenCoder(path, kept=kept)
