"""Exact tokenizer ids of texts, put together from the ids of their words.

Both supported vocabularies cut a text into words before they merge anything,
so the ids of a text are the ids of its words in order.  A word is encoded by
the ``tokenizers`` library once and remembered; a text then costs one look-up
per word.  Texts that hold a special token's string go to the library whole,
because the library cuts those out before it looks for words.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import islice

import numpy as np

#: White space as the library's patterns see it (Unicode White_Space).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = frozenset(chr(i) for i in range(0x3001) if re.match(f"[{_SPACE}]", chr(i)))
#: Bytes of remembered words and their ids, unless a caller allows fewer; beyond that only the half met first stays,
#: which holds the common words.
REMEMBERED_BYTES = 300_000_000
#: Bytes that a remembered word takes besides its characters and ids.
WORD_BYTES = 180
#: New words that one call of the library encodes together.
WORDS_IN_A_RUN = 64


class WordEncoder:
    """Encodes texts with one tokenizer file; ids come as bytes of the little-endian ``id_type``.

    Byte-level vocabularies keep white space, a blank with the word after it
    (``keeps_space``); others drop it.
    """

    def __init__(self, path: str, remembered_bytes: int = REMEMBERED_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.keeps_space = len(self.tokenizer.encode("a\nb", add_special_tokens=False).ids) == 3
        if self.keeps_space:
            self._split = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
            self._mark, self._between = "\n", "\n"
        else:
            self._split = re.compile("[^\t-\r ]+").findall
            self._mark, self._between = "\0", " \0 "
        (self._mark_id,) = self.tokenizer.encode(self._mark, add_special_tokens=False).ids
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._bytes, self._most_bytes = 0, remembered_bytes

    @functools.cached_property
    def _spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """Every id in decimal, and the token that it decodes to."""
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return np.array([str(i) for i in range(len(tokens))], object), np.array(tokens, object)

    def spell(self, ids: list[np.ndarray]) -> tuple[list[str], list[str]]:
        """Each text's ids in decimal, joined by blanks, and their decoding as the library gives it."""
        numbers, tokens = self._spelled
        spelled = [" ".join(numbers[x].tolist()) for x in ids]
        if self.tokenizer.decoder is None:  # then the library joins the tokens by blanks
            return spelled, [" ".join(tokens[x].tolist()) for x in ids]
        return spelled, self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many to a call: a mark stands between them whose id no other text yields."""
        plain = [w for w in words if self._mark not in w and w[-1] not in _SPACES]
        if len(plain) < len(words):
            self._known.update((w, self._whole(w)) for w in set(words).difference(plain))
        runs = [plain[i : i + WORDS_IN_A_RUN] for i in range(0, len(plain), WORDS_IN_A_RUN)]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast([self._between.join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(found.ids, self.id_type)
            ends = np.flatnonzero(ids == self._mark_id)
            if len(ends) != len(run) - 1:
                raise ValueError("the tokenizer merges over word boundaries; it can't be used word by word")
            raw, start = ids.tobytes(), 0
            for w, end in zip(run, [*(ends * self.id_type.itemsize).tolist(), len(raw)]):
                self._known[w] = raw[start:end]
                start = end + self.id_type.itemsize

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, exactly as the library gives them for the whole text."""
        if self._bytes > self._most_bytes:
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._bytes //= 2
        known, found, missing, new = self._known, [], [], set()
        for text in texts:
            if any(s in text for s in self._special):
                found.append([self._whole(text)])
                continue
            words = self._split(text)
            ids = [known.get(w) for w in words]
            if None in ids:
                places = [(i, words[i]) for i, x in enumerate(ids) if x is None]
                missing.append((ids, places))
                new.update(w for _, w in places)
            found.append(ids)
        if new:
            self._learn(list(new))
            self._bytes += sum(map(len, new)) * 2 + len(new) * WORD_BYTES
        for ids, places in missing:
            for i, word in places:
                ids[i] = known[word]
        return [b"".join(ids) for ids in found]


@functools.lru_cache(maxsize=4)
def word_encoder(path: str, remembered_bytes: int = REMEMBERED_BYTES) -> WordEncoder:
    """The encoder of a tokenizer file, one per Python process."""
    return WordEncoder(path, remembered_bytes)
