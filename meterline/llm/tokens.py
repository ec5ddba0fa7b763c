"""Fast whole-text encoding with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Words whose ids a Python worker remembers between texts.
REMEMBERED = 300_000

# How the vocabulary's byte-level pre-tokenizer cuts a text.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, Callable[[str], bytes]] = {}


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written with the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def load_encoding(model_json: str) -> tiktoken.Encoding:
    """A byte-level BPE file of the ``tokenizers`` library as rank table.

    Ids can serve as merge ranks only if later merges have larger ids, which is
    checked. The file's added tokens are left out, so texts that quote one need
    the library itself.
    """
    spec = json.loads(model_json)
    special = {t["content"] for t in spec.get("added_tokens", ())}
    byte_of, vocab = _byte_of(), spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})


def encoder(model_json: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian unsigned 32-bit values.

    No token spans the start of a word that follows a single space, so words are
    looked up among those seen before, and a text's new words are encoded in one
    call. Texts with longer runs of white space around a space are encoded whole,
    and those that quote an added token, such as an end marker, by ``tokenizers``.
    """
    key = hash(model_json)
    if key in _encoders:
        return _encoders[key]
    encoding = load_encoding(model_json)
    spaced = np.zeros(encoding.max_token_value + 1, dtype=bool)
    spaced[[i for token, i in encoding._mergeable_ranks.items() if token[:1] == b" "]] = True
    known: dict[str, bytes] = {}
    added = [re.escape(t["content"]) for t in json.loads(model_json).get("added_tokens", ())]
    quoted = re.compile("|".join(added) or r"(?!)")
    exact: list[Tokenizer] = []

    def marked(text: str) -> bytes:
        if not exact:
            exact.append(Tokenizer.from_str(model_json))
        return array("I", exact[0].encode(text, add_special_tokens=False).ids).tobytes()

    def whole(text: str) -> bytes:
        return array("I", encoding.encode_ordinary(text)).tobytes()

    def encode(text: str) -> bytes:
        if quoted.search(text):
            return marked(text)
        first, *words = text.split(" ")
        found = list(map(known.get, words))
        if None in found:
            new = [w for w, ids in zip(words, found) if ids is None]
            if any(not w or w[0].isspace() for w in new):
                return whole(text)
            ids = np.array(encoding.encode_ordinary(" " + " ".join(new)), dtype="<u4")
            cuts = [*(4 * np.flatnonzero(spaced[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            parts = [data[a:b] for a, b in zip(cuts, cuts[1:])]
            if len(known) > REMEMBERED:
                known.clear()
            known.update(zip(new, parts))
            rest = iter(parts)
            found = [next(rest) if ids is None else ids for ids in found]
        return whole(first) + b"".join(found)

    _encoders[key] = encode
    return encode
