"""Payload digests as different crawlers write them."""

from __future__ import annotations

import base64
import hashlib

import pytest

from cabsight.llm import warc


def _archived(digest: str, payload: bytes) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("name", ["md5", "sha1", "SHA-256", "sha512"])
def test_every_common_notation_is_checked(name):
    digest = hashlib.new(name.lower().replace("-", ""), b"page").digest()
    base32 = base64.b32encode(digest).decode()
    for value in (digest.hex(), digest.hex().upper(), base32, base32.lower(), base32.rstrip("=")):
        assert [r["problem"] for r in warc.records(_archived(f"{name}:{value}", b"page"))] == [None]
        assert [r["problem"] for r in warc.records(_archived(f"{name}:{value}", b"pige"))] != [None]


def test_unknown_digests_do_not_reject_a_record():
    for digest in ("blake9:abc", "sha1:", "nothing"):
        assert [r["problem"] for r in warc.records(_archived(digest, b"page"))] == [None]
