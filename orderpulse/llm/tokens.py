"""Token ids of whole texts by the tokenizers library, with the ids of each word kept for reuse."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

from tokenizers import Tokenizer

BLANK = " \t\n\r\f\v"
#: Words with their leading space and runs of white space, as byte-level vocabularies cut them.
WITH_SPACES = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: White space beyond ASCII can join a run with what WITH_SPACES puts apart.
OTHER_SPACE = re.compile(f"[^\\S{BLANK}]")
#: Byte-level vocabularies write each byte as a character: visible ones of Latin-1 as they are, the rest from U+0100 on.
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
SPACE_CHARACTER = chr(BYTE_CHARACTERS[32])
#: Marks that vocabularies cut off together after a word's letters; an apostrophe can belong to the word.
MARKS = "".join(c for c in string.punctuation if c != "'")
#: Words remembered at most by a Python worker; beyond it, only those met first stay, among them the common ones.
KEPT_WORDS = 300_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordIds(dict):
    """Maps texts to their ids as little-endian 32-bit numbers, asking the library once per word.

    Two kinds of vocabulary let a text be cut at white space without changing its ids:
    byte-level ones that keep spaces with the word after them, and ones that drop white
    space. Texts for any other kind are encoded whole.
    """

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(spec)
        self.model = self.library.model
        #: Each id as bytes.
        self.written = [i.to_bytes(4, "little") for i in range(1 + max(self.library.get_vocab(with_added_tokens=True).values(), default=0))]
        parsed = json.loads(spec)
        added = parsed.get("added_tokens") or []
        #: Texts that contain one of these have ids that do not come from their words.
        self.added = [t["content"] for t in added]
        before = parsed["pre_tokenizer"] or {}
        steps = [s["type"] for s in (parsed["normalizer"] or {}).get("normalizers", [])]
        self.keeps_space = (parsed["normalizer"] is None and before.get("type") == "ByteLevel"
                            and before.get("use_regex") and not before.get("add_prefix_space"))
        self.drops_space = (steps == ["NFC", "Replace", "Lowercase"]
                            and [s["type"] for s in before.get("pretokenizers", [])] == ["Split", "ByteLevel"]
                            and before["pretokenizers"][0]["behavior"] == "Removed"
                            and not any(t["normalized"] for t in added))

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.found(word)
        return ids

    def known(self, word: str) -> bytes:
        """The ids of a word that is a part or another form of one in a text, and not remembered for itself."""
        ids = self.get(word)
        return self.found(word) if ids is None else ids

    def found(self, word: str) -> bytes:
        stem = word[1:] if self.keeps_space and word[:1] == " " else word
        if stem.isascii() and stem.isalpha():
            # Letters of ASCII stand for themselves, in any vocabulary and normal form.
            if self.drops_space and not stem.islower():
                return self.known(stem.lower())
            return self.pieces(stem if stem is word else SPACE_CHARACTER + stem)
        letters = stem.rstrip(MARKS)
        if len(letters) < len(stem) and letters.lower().isalpha():
            cut = len(word) - len(stem) + len(letters)
            return self.known(word[:cut]) + self[word[cut:]]
        if not stem.isalpha() or "Σ" in stem or not is_normalized("NFC", stem):
            return self.encode_whole(word)
        if self.drops_space and stem != stem.lower():
            return self.known(stem.lower())
        return self.pieces(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))

    def pieces(self, spelled: str) -> bytes:
        """The ids of one word in the vocabulary's characters."""
        written = self.written
        return b"".join([written[p.id] for p in self.model.tokenize(spelled)])

    def encode_whole(self, text: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.library.encode(text, add_special_tokens=False).ids])

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        if len(self) > KEPT_WORDS:
            first = dict(islice(self.items(), KEPT_WORDS // 4))
            self.clear()
            self.update(first)
        if not (self.keeps_space or self.drops_space) or OTHER_SPACE.search(text) or any(t in text for t in self.added):
            return self.encode_whole(text)
        return b"".join(map(self.__getitem__, WITH_SPACES.findall(text) if self.keeps_space else text.split()))


@lru_cache(2)
def word_ids(spec: str) -> WordIds:
    """One per Python worker and vocabulary, shared by its tasks."""
    return WordIds(spec)
