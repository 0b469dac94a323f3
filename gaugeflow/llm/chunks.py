"""Tokenizing texts word by word, with a bounded memory of known words.

Tokenizers never join characters across a single space between two words, so the ids of a text are
those of its words in a row.  Words repeat, so most are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable


class KnownWords:
    """Token ids (little-endian unsigned 32-bit) of words that follow a space.

    ``encode_words`` gives the ids of many new words at once, each read as if a single space stood before
    it; ``encode_text`` gives those of any text.  Up to ``most`` words of ten letters on average are remembered
    between batches, or fewer longer ones.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], encode_text: Callable[[str], bytes],
                 most: int = 150_000):
        self.encode_words = encode_words
        self.encode_text = encode_text
        self.most = most
        self.ids: dict[str, bytes | None] = {}
        self.letters = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text."""
        if len(self.ids) > self.most or self.letters > 10 * self.most:
            self.forget()
        split = [text.split(" ") for text in texts]
        new = list({word for words in split for word in words[1:]}.difference(self.ids))
        # Next to other white space, a space belongs to a longer run, which only the whole text shows.
        plain = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        self.letters += sum(map(len, new))
        self.ids.update(dict.fromkeys(new))
        self.ids.update(zip(plain, self.encode_words(plain), strict=True))
        return [self._joined(text, words) for text, words in zip(texts, split, strict=True)]

    def forget(self) -> None:
        """Frees the memory of known words."""
        self.ids.clear()
        self.letters = 0

    def _joined(self, text: str, words: list[str]) -> bytes:
        first = words[0]
        known = list(map(self.ids.__getitem__, words[1:]))
        if not first or first[-1].isspace() or None in known:
            return self.encode_text(text)
        return self.encode_text(first) + b"".join(known)
