"""Public tokenizer files as functions from text to token ids."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

#: How the byte-level vocabulary splits text before merging bytes.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stretches(text: str) -> list[str]:
    """``text`` cut at its single spaces between other characters, which are left out.

    No token joins characters across such a space, so stretches can be tokenized apart.
    """
    if text[:1].isspace() or text[-1:].isspace() or _TWO_SPACES.search(text):
        return _SINGLE_SPACE.split(text)
    return text.split(" ")


@lru_cache(maxsize=2)
def _byte_level(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of a byte-level vocabulary by their bytes, and of its special tokens by their strings."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # Vocabulary files write printable bytes as themselves, others from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    symbols = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ordinary = {
        bytes(symbols[c] for c in token): number
        for token, number in content["model"]["vocab"].items()
        if token not in special
    }
    return ordinary, special


def token_sizes(path: str) -> dict[int, int]:
    """Bytes of text that each ordinary id of a byte-level vocabulary stands for."""
    return {number: len(token) for token, number in _byte_level(path)[0].items()}


@lru_cache(maxsize=4)
def byte_level_encoder(path: str, special: bool = False) -> Callable[[str], Sequence[int]]:
    """Turns text into the ids of the byte-level vocabulary in ``path``.

    The file is a ``tokenizers`` one; its merges run in ``tiktoken``, which gives
    the same ids in a sixth of the time.  That library gives up on white space
    running over some hundred thousand characters, where the first takes over.
    With ``special``, the strings of special tokens in a text become their ids;
    otherwise they are ordinary text.
    """
    import tiktoken
    from tokenizers import Tokenizer

    ranks, known = _byte_level(path)
    used = known if special else {}
    fast = tiktoken.Encoding("ranks", pat_str=PIECE, mergeable_ranks=ranks, special_tokens=used)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except BaseException as error:
            if type(error).__name__ != "PanicException":
                raise
        slow = Tokenizer.from_file(path)
        slow.encode_special_tokens = not special
        return slow.encode(text, add_special_tokens=False).ids

    return encode
