"""Token alignment against a comparison of all byte ranges. All texts here are made up."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from storeledger.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["The quick brown fox doesn't jump.", "Über  größere\n\n  Wörter \t hinaus ", "", None, " ", "   ", "a", "x \n",
         "日本語 and ёлка, naïve 🙂🙃", "<|endoftext|> </s> <s><unk> [INST]", "one▁two", "a b 　c\r\n", "tab\t tab",
         "12345 67.89%  --== ", "supercalifragilistic" * 40, "The quick brown fox doesn't jump.", "ends with space ", "'s 'll it's"]


def byte_sign(sign, cache={}):
    """The byte that a sign of the byte-level alphabet stands for."""
    if not cache:
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        cache.update({chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)})
    return cache[sign]


def plain_alignment(text, bpe, pieces):
    """Ids of both sides and all pairs whose byte ranges overlap, or None."""
    ids_a = bpe.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = pieces.encode(text) if text else []
    bytes_a = [bytes(map(byte_sign, bpe.id_to_token(i))) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
               for p in map(pieces.id_to_piece, ids_b)]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    spans = []
    for tokens in (bytes_a, bytes_b):
        ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
        spans.append(list(zip([0, *ends], ends)))
    links = [(a, b) for a, (s, e) in zip(ids_a, spans[0]) for b, (t, f) in zip(ids_b, spans[1]) if s < f and t < e]
    cuts = [0, *sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})]
    groups = ["|".join(",".join(str(i) for i, (s, e) in zip(ids, span) if low <= s and e <= high)
                       for ids, span in zip((ids_a, ids_b), spans)) for low, high in zip(cuts, cuts[1:])]
    return len(ids_a), len(ids_b), groups, links


@pytest.mark.parametrize("frequent", [0, 7, 1 << 19])
def test_alignment_matches_a_plain_comparison(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    bpe = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = [plain_alignment(t, bpe, pieces) for t in TEXTS]
    counts = Counter(link for p in plain if p for link in p[3])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = {}
    for i, p in enumerate(plain):
        expected[i] = (0,) * 6 + ("",) if p is None else (
            p[0], p[1], len(p[2]), len(p[3]), sum(counts[link] == highest[link[1]] for link in p[3]),
            sum(counts[link] for link in p[3]), sha256(";".join(p[2]).encode()).hexdigest())
    assert expected[10] == expected[2] and expected[9] != expected[2]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, links int, groups string")
    found = token_alignment.alignment_report(table, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"),
                                             os.path.join(FOLDER, "piece_bpe_32k.model")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(TEXTS)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.alignment_report(table, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"),
                                            os.path.join(FOLDER, "piece_bpe_32k.model")).collect() == []
