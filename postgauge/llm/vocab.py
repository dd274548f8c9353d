"""Encoders for public vocabulary files, and exact encoding of texts too long for one call.

``load_encoder`` takes the path of a ``.json`` file of the tokenizers library or a ``.model``
file of sentencepiece. An encoder maps a text to its token ids and each token's first character.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

Encoder = Callable[[str], tuple[np.ndarray, Callable[[], np.ndarray]]]

#: How a byte-level vocabulary cuts text before merging bytes: public pattern of that family.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of the vocabulary file ``name`` in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file; one per Python worker. Ids are those of the file's own
    library without added start or end tokens; special strings inside a text follow its default."""
    if path.endswith(".model"):
        return _sentencepiece_encoder(path)
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return _byte_level_encoder(spec, path) if _is_byte_level(spec) else _library_encoder(path)


def _character_bytes() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _is_byte_level(spec: dict) -> bool:
    """Whether merging bytes by token id gives what the file says: a plain byte-level BPE whose
    merges are listed in the order of the ids they make."""
    cut, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if spec.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        return False
    if model.get("type") != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
        return False
    if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
        return False
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return all(model["vocab"].get(a + b) == 256 + k for k, (a, b) in enumerate(pairs))


def _characters_at(text: str, places: np.ndarray) -> np.ndarray:
    """The characters that hold the given byte positions of the text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return (np.cumsum((raw & 0xC0) != 0x80) - 1)[np.minimum(places, len(raw) - 1)]


def _byte_level_encoder(spec: dict, path: str) -> Encoder:
    import tiktoken

    as_byte = _character_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in [*ranks.items(), *((k.encode(), i) for k, i in special.items())]:
        widths[i] = len(token)

    def encode(text: str):
        try:
            ids = encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the pattern's search gives up in very long runs of blanks
            return _library_encoder(path)(text)
        return ids, lambda: _characters_at(text, np.cumsum(widths[ids]) - widths[ids])

    return encode


@lru_cache(maxsize=4)
def _library_encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str):
        found = tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.uint32), lambda: np.array([a for a, _ in found.offsets], np.int64)

    return encode


def _sentencepiece_encoder(path: str) -> Encoder:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(text: str):
        ids = np.array(model.encode(text), np.uint32)

        def starts() -> np.ndarray:
            return _characters_at(text, np.array([p.begin for p in model.encode(text, return_type="proto").pieces], np.int64))

        return ids, starts

    return encode


def _stable(text: str, at: int) -> bool:
    """Whether every vocabulary read here starts a token at ``at`` whatever surrounds the two
    characters: a blank right after a printable ASCII character. Merges never cross that place."""
    return 0 < at < len(text) and text[at] in " \n" and "!" <= text[at - 1] <= "~"


def encode_spliced(encode: Encoder, text: str, chunk: int = 65536, overlap: int = 512) -> Iterator[np.ndarray]:
    """Token ids of a text of any length, in order, a chunk at a time.

    Neighbouring chunks overlap. Both encodings of an overlap are compared, and the chunks are
    joined where both start a token at a place that no context can move. Where an overlap holds no
    such place, the left chunk is encoded again with twice the overlap, up to the text's end.
    """
    if len(text) <= chunk + overlap:
        yield encode(text)[0]
        return
    begin, (ids, starts), done = 0, encode(text[: chunk + overlap]), 0
    reach = chunk + overlap
    places = starts()
    while True:
        follow = begin + chunk
        if reach >= len(text):
            yield ids[done:]
            return
        right_ids, right_starts = encode(text[follow : follow + chunk + overlap])
        right_places = right_starts() + follow
        common = np.intersect1d(places[done:] + begin, right_places)
        joint = next((int(p) for p in common if follow < p < reach and _stable(text, int(p))), None)
        if joint is None:
            reach = min(len(text), reach + 2 * (reach - follow))
            ids, starts = encode(text[begin:reach])
            places = starts()
            if done:
                done = int(np.searchsorted(places, kept))
            continue
        yield ids[done : int(np.searchsorted(places, joint - begin))]
        begin, reach = follow, min(len(text), follow + chunk + overlap)
        ids, places = right_ids, right_places - follow
        done = int(np.searchsorted(places, joint - begin))
        kept = joint - begin


def encode_whole(encode: Encoder, text: str | None) -> np.ndarray:
    """All token ids of a text; none for null."""
    if not text:
        return np.empty(0, np.uint32)
    return np.concatenate(list(encode_spliced(encode, text)))
