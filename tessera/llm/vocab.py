"""Public tokenizer files for Python workers.

The caller names the folder of the files, by default the one in
``TOKENIZER_DIR``.  They are read once where the job starts and broadcast: a
vocabulary has a fixed size of a megabyte or two, and executors need no copy.
"""

from __future__ import annotations

import base64
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pre-token pattern that belongs to the byte-level vocabulary.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"

_ENCODERS: dict[int, tiktoken.Encoding] = {}


def broadcast_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The bytes of one tokenizer file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_bpe(ranks: Broadcast) -> tiktoken.Encoding:
    """The byte-level BPE encoder of a broadcast rank file, built once per worker."""
    data = ranks.value
    key = hash(data)
    if key not in _ENCODERS:
        merges = {base64.b64decode(token): int(rank)
                  for token, rank in (line.split() for line in data.splitlines() if line)}
        _ENCODERS[key] = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges,
                                           special_tokens={END_OF_TEXT: len(merges)})
    return _ENCODERS[key]
