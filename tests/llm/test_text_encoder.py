"""Encoding by distinct pieces gives the tokenizer's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from ratewise.llm import text_encoder

# Made-up snippets whose white space, marks and added tokens meet in every order.
SNIPPETS = ["a", " ", "  ", "\n", "\n\n", "foo", "Bar,", "12", "<|endoftext|>", "'s", "é", "　", "日本", "\t", "...", "😀", "\r\n", "\x1c", "\x85", "\0", "I'll"]


def test_same_ids_as_whole_texts(monkeypatch):
    encoder = text_encoder.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(text_encoder, "MAX_KEPT", 300)  # so that what was learnt is forgotten on the way
    rng = random.Random(1)
    for size in (0, 1, 50, 5000):
        texts = ["".join(rng.choice(SNIPPETS) for _ in range(rng.randrange(12))) for _ in range(size)]
        for got, wanted in zip(encoder.encode(pa.array(texts, pa.string())), encoder.whole(texts)):
            assert np.array_equal(got, wanted)
