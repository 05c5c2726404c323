"""Fast encoding with byte-level tokenizer definitions."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from streamstats.llm.bpe import BYTE_LETTERS

# How byte-level definitions without a pattern of their own split text.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """Ids of texts for a byte-level BPE definition (JSON) whose ids follow its merge order.

    Every token is a run of the text's UTF-8 bytes, so token lengths alone give
    each token's place in the text.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        ids = [vocab[a + b] for a, b in merges]
        if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"] or ids != sorted(ids):
            raise ValueError("needs a byte-level definition without a normalizer, with ids in merge order")
        letters = {chr(v): k for k, v in BYTE_LETTERS.items()}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(letters.get(c, ord(c) & 255) for c in t): i for t, i in vocab.items() if t not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.definition = definition
        self.sizes = np.zeros(max(*ranks.values(), *special.values()) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a text; special tokens written out in it are themselves or, without ``special``, plain text."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # very long runs of white space exceed its pattern matcher's stack
            slow = Tokenizer.from_str(self.definition)
            slow.no_truncation()
            slow.encode_special_tokens = not special
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
