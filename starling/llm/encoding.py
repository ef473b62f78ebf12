"""Tokenizer files as fast encoders inside Spark tasks."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np

# How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes to id, if the file is plain byte-level BPE whose ids follow the order of merges."""
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (model["type"] == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
             and not pre.get("add_prefix_space") and spec.get("normalizer") is None
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if not plain:
        return None
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in pairs]
    if merged != list(range(256, 256 + len(merged))):
        return None
    letters, special = _byte_of_letter(), {t["content"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class Encoder:
    """Texts to token ids, as the file's own library gives them, without added special tokens.

    .model files go to sentencepiece and .json files to tokenizers; plain byte-level BPE is merged by
    tiktoken from the same file, which gives the same ids about four times faster.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda text: np.array(model.encode(text, num_threads=1), dtype=np.uint32)
            self.decode = lambda ids: model.decode([int(i) for i in ids])
            return
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        ranks = _merge_ranks(spec)
        if ranks is None:
            import tokenizers

            library = tokenizers.Tokenizer.from_file(path)
            library.no_truncation()
            library.no_padding()
            self.encode = lambda text: np.array(library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            self.decode = lambda ids: library.decode([int(i) for i in ids], skip_special_tokens=False)
            return
        import tiktoken

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        model = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.encode = lambda text: model.encode_to_numpy(text, allowed_special="all")
        self.decode = lambda ids: model.decode([int(i) for i in ids], errors="strict")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, opened once per Python worker."""
    return Encoder(path)


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file, to keep what different versions produce apart."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts_of(column) -> Iterator[str]:
    """The strings of an Arrow column one at a time, null as the empty text."""
    return (value.as_py() or "" for value in column)
