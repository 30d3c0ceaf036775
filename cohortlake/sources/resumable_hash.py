"""Resumable SHA-256 hashing, with state that can be passed between tasks.

``hashlib`` cannot export intermediate hash state, but the underlying OpenSSL library can.
"""

import ctypes
from collections.abc import Iterable
from importlib.util import find_spec

# Sizes of OpenSSL's SHA256_CTX struct (which contains no pointers) and of a SHA-256 digest.
_STATE_BYTES, _DIGEST_BYTES = 112, 32


def _load_openssl() -> ctypes.CDLL | None:
    spec = find_spec("_hashlib")
    return ctypes.CDLL(spec.origin) if spec and spec.has_location else None


def is_available() -> bool:
    """Return whether OpenSSL is accessible. Statically linked Python builds may not expose it."""
    return hasattr(_load_openssl(), "SHA256_Init")


def begun(prefix: bytes) -> bytes:
    """Initialize a hash with ``prefix`` and return its state."""
    state = ctypes.create_string_buffer(_STATE_BYTES)
    _load_openssl().SHA256_Init(state)
    return update_states([state.raw], [prefix])[0]


def update_states(states: Iterable[bytes], chunks: Iterable[bytes]) -> list[bytes]:
    """Update every hash state with the same chunks and return the new states."""
    update = _load_openssl().SHA256_Update
    buffers = [ctypes.create_string_buffer(state, _STATE_BYTES) for state in states]
    for chunk in chunks:
        for buffer in buffers:
            update(buffer, chunk, ctypes.c_size_t(len(chunk)))
    return [buffer.raw for buffer in buffers]


def finalize_digest(state: bytes, suffix: bytes) -> str:
    """Update a hash state with ``suffix`` and return the lowercase hex digest."""
    final_state = ctypes.create_string_buffer(
        update_states([state], [suffix])[0], _STATE_BYTES
    )
    digest = ctypes.create_string_buffer(_DIGEST_BYTES)
    _load_openssl().SHA256_Final(digest, final_state)
    return digest.raw.hex()
