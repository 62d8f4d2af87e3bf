"""Tokenizer definitions in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import os
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Splits a word into leading Latin-1 `letters` and the `rest`, which cannot start with a letter or
# combining mark.
LATIN_LETTERS = r"(?s)^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[\x00-@\[-`{-~].*|)$"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, file_name)


def latin1_byte_level_tokens() -> list[str]:
    """Return the byte-level representation of each of the first 256 code points."""
    pre_tokenize = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return [pre_tokenize(chr(code_point))[0][0] for code_point in range(256)]


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Its contents are sent with tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")
