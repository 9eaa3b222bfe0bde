"""Token ids of whole texts, as the tokenizer libraries give them, at a speed that suits a corpus."""

from __future__ import annotations

import functools
import json
import struct

# How a byte-level tokenizer without a pattern of its own parts a text before it merges bytes.
_BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _merge_encoder(settings: dict):
    """A faster encoder with the same ids, if the tokenizer is plain byte-level BPE; else None."""
    before, model = settings.get("pre_tokenizer") or {}, settings["model"]
    plain = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
             and settings.get("normalizer") is None and model.get("type") == "BPE" and not model.get("dropout")
             and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word")
                         for t in settings.get("added_tokens") or []))
    if not plain:
        return None
    vocabulary, special = model["vocab"], {t["content"]: t["id"] for t in settings.get("added_tokens") or []}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [vocabulary.get(a + b, -1) for a, b in pairs]
    if any(a >= b for a, b in zip(order, order[1:])):
        return None                                   # merges in another order than ids
    import tiktoken

    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary.items() if token not in special}
    encoder = tiktoken.Encoding("merges", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class TokenIds:
    """Encodes whole texts without added begin or end tokens, truncation or padding.

    `path` names a `.json` file of the tokenizers library or a `.model` file of
    sentencepiece. Ids come as bytes: unsigned 32-bit numbers, little-endian.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
            if merged := _merge_encoder(json.loads(tokenizer.to_str())):
                self._encode = merged
                return
        self._encode = lambda text: struct.pack(f"<{len(ids := encode(text))}I", *ids)

    def __call__(self, text: str) -> bytes:
        return self._encode(text)


@functools.cache
def token_ids(path: str) -> TokenIds:
    """One encoder for each file and Python worker."""
    return TokenIds(path)
