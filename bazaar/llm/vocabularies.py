"""Byte-pair vocabularies in the `tokenizers` JSON layout, as merge ranks over bytes."""

from __future__ import annotations

import json

from bazaar.llm.bpe import LETTERS, WORD_END

END = b"\x00"  # stands for the end of a word in vocabularies that mark it


def merge_ranks(path: str) -> dict[bytes, int]:
    """Id of each token that merges reach, by its bytes; a lower id is merged first."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, special = spec["model"], {token["content"] for token in spec["added_tokens"]}
    order = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if order != sorted(order):
        raise ValueError(f"{path} doesn't number its tokens in the order of their merges")
    ends = bool(model.get("end_of_word_suffix"))
    of_letter = {ord(letter): b for b, letter in LETTERS.items()}
    ranks = {}
    for token, i in model["vocab"].items():
        if token not in special:
            marked = ends and token.endswith(WORD_END) and token != WORD_END
            ranks[(token[: -len(WORD_END)] if marked else token).translate(of_letter).encode("latin-1") + END * marked] = i
    return ranks
