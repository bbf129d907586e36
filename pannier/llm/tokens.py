"""Tokenize text with a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

Token ids match the output of ``tokenizers`` with ``add_special_tokens=False``. They are computed by ``tiktoken``, which
is several times faster.
"""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The byte-level pre-tokenizer pattern without its lookahead, which requires a slow backtracking regex engine.
# ``encode`` emulates the lookahead by splitting the text before the last character of a whitespace run.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)

# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
WHITESPACE_RUN_PATTERN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")


def load_vocabulary(path: str | None = None) -> tiktoken.Encoding:
    """Load a vocabulary file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(
            f"{file} is not a plain byte-level BPE vocabulary whose ids follow the order of its merges."
        )

    # The file encodes printable bytes as Latin-1 characters and the rest as consecutive code points from U+0100.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ordinary = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token not in special
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in ordinary.items()
    }
    return tiktoken.Encoding(
        file.stem,
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def encode(vocabulary: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode ``text`` as uint32 token ids. Special tokens that appear literally in the text get their special ids."""
    special = tuple(vocabulary.special_tokens_set)
    ends = (run.end() for run in WHITESPACE_RUN_PATTERN.finditer(text))
    boundaries = [
        0,
        *(
            end - 1
            for end in ends
            if end < len(text) and not text.startswith(special, end)
        ),
        len(text),
    ]
    parts = (text[start:end] for start, end in pairwise(boundaries))
    return np.concatenate(
        [vocabulary.encode_to_numpy(part, allowed_special="all") for part in parts]
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")]
        for merge in model.get("merges", [])
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and bool(merge_ids)
        and merge_ids == sorted(merge_ids)
    )
