"""Splitting UTF-8 texts into words inside Python tasks."""

from __future__ import annotations

# Bytes of ASCII characters other than letters and digits separate words; A-Z
# is lowered; bytes of all other characters belong to words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 0x20
    for b in range(256)
)


def ascii_words(text: bytes | None) -> list[bytes]:
    """Words of a text in lower case (A-Z only); a null text has none."""
    return text.translate(_WORD_BYTES).split() if text else []
