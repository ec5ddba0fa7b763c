"""Token ids of texts that quote special tokens."""

import os

import numpy as np
from tokenizers import Tokenizer

from meterline.llm.tokens import encoder


def test_quoted_markers_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = encoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    for text in ("a<|endoftext|>b", "one  <|endoftext|> two\n<|endoftext|>", "<|endoftext", "plain words"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encode("a<|endoftext|>b"), "<u4").tolist() == [64, 50256, 65]
