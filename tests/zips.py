"""Builders of small ZIP archives with cp1252 feed members, for tests."""

from __future__ import annotations

import io
import zipfile


def member(text: str) -> bytes:
    """A feed member as delivered: cp1252 text with CRLF line ends."""
    return text.strip("\n").replace("\n", "\r\n").encode("cp1252") + b"\r\n"


def archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buffer.getvalue()
