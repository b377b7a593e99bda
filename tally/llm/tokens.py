"""Token ids of whole texts, worked out once per distinct word.

A ``tokenizers`` vocabulary whose pre-tokenizer never joins characters across
white space gives each word the same ids wherever it stands. So every batch is
split into words, each distinct word is encoded once, and the ids are put
together with numpy.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words of Latin letters, which form one pre-token, and the signs that may follow, which form another.
PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"
#: Words whose ids a worker keeps for later batches; when full, it starts afresh.
KEPT_WORDS = 250_000
#: Bytes of text worked on at once.
RUN_BYTES = 8 << 20


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per worker process."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts with a byte-level, lower-casing, word-end vocabulary."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        one = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in (*range(97, 123), *range(0xDF, 0x100)) if c != 0xF7]
        self.shown = str.maketrans({c: one.pre_tokenize_str(c)[0][0] for c in letters})
        self.kept: dict[str, list[int]] = {}

    def _pre_tokens(self, words: pa.Array) -> tuple[list[list[int]], np.ndarray]:
        """Ids of each distinct word, all of which are single pre-tokens, and the place of each given one among them."""
        if len(self.kept) > KEPT_WORDS:
            self.kept = {}
        kept, tokenize, shown, out = self.kept, self.whole.model.tokenize, self.shown, []
        coded = words.dictionary_encode()
        for word in _strings(coded.dictionary):
            if (ids := kept.get(word)) is None:
                pieces = tokenize(word if word.isascii() else word.translate(shown)) if word else ()
                ids = kept[word] = [p.id for p in pieces]
            out.append(ids)
        return out, coded.indices.to_numpy()

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of each word's."""
        parts = pc.extract_regex(words, pattern=PLAIN)
        plain = parts.is_valid()
        letters, of_letters = self._pre_tokens(pc.utf8_lower(pc.struct_field(parts, "letters").filter(plain)))
        signs, of_signs = self._pre_tokens(pc.struct_field(parts, "signs").filter(plain))
        plain = plain.to_numpy(zero_copy_only=False)
        others = _strings(words.filter(pa.array(~plain)))
        ids = [*letters, *signs, *(e.ids for e in self.whole.encode_batch(others, add_special_tokens=False)), []]
        # every word has two parts; the second of the other words is the empty one at the end
        place = np.full((len(words), 2), len(ids) - 1)
        place[plain, 0], place[plain, 1] = of_letters, of_signs + len(letters)
        place[~plain, 0] = np.arange(len(others)) + len(letters) + len(signs)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        return _gather(flat, sizes, place.ravel()), sizes[place].sum(1)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, ``end_id`` closing each text, and the offset of each text.

        Null counts as an empty text, which has only its end id.
        """
        split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        flat, sizes = self._words(coded.dictionary)
        index = coded.indices.to_numpy()
        # word boundaries -> text boundaries, with one more id after each text
        done = np.concatenate([[0], np.cumsum(sizes[index])])
        bounds = split.offsets.to_numpy()
        bounds = done[bounds - bounds[0]]
        return np.insert(_gather(flat, sizes, index), bounds[1:], end_id), bounds + np.arange(len(bounds))


def _strings(texts: pa.Array) -> list[str]:
    # several times faster than to_pylist
    return texts.to_numpy(zero_copy_only=False).tolist()


def _gather(flat: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The ids of the words at ``index``, end to end, from those of all words."""
    first, taken = np.cumsum(sizes) - sizes, sizes[index]
    start = np.cumsum(taken) - taken
    return flat[np.repeat(first[index] - start, taken) + np.arange(int(taken.sum()))]


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES):
    """Slices of an Arrow string array of about ``run_bytes`` bytes, with their first row."""
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False))])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + run_bytes, "right")) - 1)
        yield first, texts.slice(first, last - first)
        pa.default_memory_pool().release_unused()  # else each run's arrays stay with the worker
        first = last
