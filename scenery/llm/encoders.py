"""Tokenizers as tasks need them: loaded once per worker process from file contents
that were read on the driver, together with the bytes that each token stands for."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

from scenery.llm.tokens import PATTERN

#: Files in the folder that ``TOKENIZER_DIR`` names: base64 tokens with their ranks,
#: and a sentence-piece model.
RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: The special token of the rank file's vocabulary; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"


def tokenizer_file(name: str, path: str | None = None) -> bytes:
    """Contents of ``path``, by default of ``name`` in the tokenizer folder."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


@lru_cache(2)
def byte_encoder(ranks: bytes, special: bool = False):
    """A byte-level encoder and the bytes of each id. With ``special``, the
    special token's string in a text becomes its id; otherwise it is plain text."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    known = {END_OF_TEXT: len(table)} if special else {}
    spelled = [b""] * len(table)
    for token, rank in table.items():
        spelled[rank] = token
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=known), spelled


@lru_cache(1)
def piece_encoder(model: bytes):
    """A sentence-piece encoder and the bytes of each id."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(piece[3:-1], 16)]) if encoder.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in ((i, encoder.id_to_piece(i)) for i in range(encoder.get_piece_size()))]
    return encoder, spelled
