"""Token ids of whole texts by a tokenizer file, computed once per word.

Byte-pair encoding never merges across a word boundary, so the ids of a text
are the ids of its words end to end. Each worker keeps the ids of the words
it has met and asks the tokenizer only for new ones, which is several times
faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

import numpy as np

# Characters with the Unicode property White_Space, which tokenizers split on.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
# A word with the one space before it; or a run of white space without the
# space that belongs to the next word.
SPACED_WORDS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")
BARE_WORDS = re.compile(f"[^{SPACES}]+")
# str.split() takes these for white space too, tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
STOPS = ".,;:!?"
# Letters that every tokenizer takes for letters and no normal form changes.
LATIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies write a byte as the character of that code if it is
# visible, and the others as the characters from code 256 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in VISIBLE)}
BYTE_SPACE = chr(BYTE_CHARACTERS[0x20])

_loaded: dict[tuple[str, bool], WordEncoder] = {}


class WordEncoder:
    """Encodes texts as unsigned 16- or 32-bit little-endian ids.

    path: a tokenizers JSON file. keeps_spaces: whether white space becomes
    part of the ids (byte-level vocabularies) or is dropped. cache_words: how
    many words' ids a worker holds before it starts afresh.
    """

    def __init__(self, path: str, keeps_spaces: bool, cache_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.lowers = "Lowercase" in str(self.tokenizer.normalizer)
        self.keeps_spaces = keeps_spaces
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}
        self.merge = self.tokenizer.model.tokenize
        samples = ["word", "größer", "ŧœþ"] + [" word", " été"] * keeps_spaces
        self.whole_words = [self._merged(word) for word in samples] == self._encoded(samples)

    def _encoded(self, words: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array(self.dtype.char, encoding.ids).tobytes() for encoding in encodings]

    def _merged(self, word: str) -> bytes:
        """Ids of a word of letters, which byte-level tokenizers never split
        before merging: their merges alone take half the time of encoding."""
        if word.isascii():
            letters = word.replace(" ", BYTE_SPACE)
        else:
            letters = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array(self.dtype.char, [token.id for token in self.merge(letters)]).tobytes()

    def _split(self, text: str) -> list[str]:
        if self.keeps_spaces:
            return SPACED_WORDS.findall(text)
        return BARE_WORDS.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, packed; none for a null or empty text."""
        if self.lowers:  # fewer different words; only a capital sigma has two small forms
            texts = [text if text is None or "\u03a3" in text else text.lower() for text in texts]
        split = [self._split(text) if text else [] for text in texts]
        if len(self.known) > self.cache_words:
            self.known = {}
        known = self.known
        # a letter or digit and the stops after it are always separate tokens,
        # so "word," needs no encoding of its own when "word" is known
        parts, stopped = set(), []
        for word in set().union(*split).difference(known):
            if word[-1] in STOPS:
                core = word.rstrip(STOPS)
                if core[-1:].isalnum():
                    stops = word[len(core) :]
                    stopped.append((word, core, stops))
                    parts.add(core)
                    parts.add(stops)
                    continue
            parts.add(word)
        others = []
        for part in parts.difference(known):
            if self.whole_words and LATIN.fullmatch(part) and (part.islower() or not self.lowers):
                known[part] = self._merged(part)
            else:
                others.append(part)
        known.update(zip(others, self._encoded(others)))
        for word, core, stops in stopped:
            known[word] = known[core] + known[stops]
        ids = known.__getitem__
        return [b"".join(map(ids, words)) for words in split]


def encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    key = (path, keeps_spaces)
    if key not in _loaded:
        _loaded[key] = WordEncoder(path, keeps_spaces)
    return _loaded[key]
