"""Normalised words of UTF-8 texts."""

from __future__ import annotations

#: A to Z become a to z; other ASCII but digits becomes a space; what lies beyond ASCII stays.
_NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def normal_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A to Z lower-cased; none if ``text`` is null."""
    return (text or b"").translate(_NORMAL).split()
