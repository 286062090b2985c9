"""Utilities for loading tokenizer definitions."""

from __future__ import annotations

import os
from pathlib import Path


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a ``tokenizer.json`` as text from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the driver; operators ship its contents to the executors.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary.

    Printable bytes keep their own code points; the rest are assigned code points from 256 up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped
