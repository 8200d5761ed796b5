"""Tokenizer vocabulary loading. The contents are shipped with tasks, so executors need no copy of the file."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | os.PathLike | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in the ``TOKENIZER_DIR`` directory if ``path`` is None."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Give a vocabulary's path, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}."
            )
        path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    return Path(path).read_bytes()
