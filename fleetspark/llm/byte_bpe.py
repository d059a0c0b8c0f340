"""Byte-level BPE tokenizers from the JSON files of the ``tokenizers`` library, encoded fast."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """Ids equal to those of ``tokenizers`` without special tokens added, several times as fast.

    Takes files whose ids follow the order of merges, as byte-level BPE files do.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("the tokenizer file is not a byte-level BPE")
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.size = max([*ranks.values(), *self.special.values()]) + 1
        self._content = content
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of a text; its special strings become special ids only if asked for."""
        allowed = {s for s in self.special if s in text} if special else set()
        try:
            return self._encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:  # a run of some 300,000 blanks is too long for its pattern matcher
            slow = Tokenizer.from_str(self._content)
            slow.encode_special_tokens = not special
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def decode(self, ids) -> str:
        return self._encoding.decode(list(ids))


@lru_cache(maxsize=2)
def from_content(content: str) -> ByteBpe:
    """One encoder for each worker process and file content."""
    return ByteBpe(content)
