"""Aligned tokens: against both tokenizers applied to whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from agora.llm.token_alignment import Aligner, Fragment, align_tokens, document_alignment
from tests.conftest import sf_dir

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Plain:
    """Both tokenizers on whole texts, and every link by comparing byte ranges."""

    def __init__(self):
        self.a, self.b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
        self.a.encode_special_tokens = True
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [i for i in range(256) if i not in visible]
        self.byte = {chr(i): i for i in visible} | {chr(256 + n): i for n, i in enumerate(rest)}

    def tokens(self, text: str) -> tuple[list, list]:
        a = [(i, bytes(self.byte[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        same = b"".join(x for _, x in a) == whole == b"".join(x for _, x in b)
        return (a, b) if text and same else ([], [])

    def groups(self, text: str | None) -> tuple[list, list]:
        """Pairs of id lists, and the linked pairs of ids."""

        def ranges(tokens):
            at = 0
            for i, piece in tokens:
                yield i, at, at + len(piece)
                at += len(piece)

        a, b = (list(ranges(tokens)) for tokens in self.tokens(text or ""))
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            ([i for i, _, end in a if low < end <= high], [i for i, _, end in b if low < end <= high])
            for low, high in zip([0, *cuts], cuts)
        ]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        return groups, links


@pytest.fixture(scope="module")
def plain():
    return Plain()


def odd_texts() -> list[str | None]:
    pick = random.Random(3)
    parts = ["the", " cat", "  ", " ", "\n", "it's", "déjà ", " ", "　", "日本 ", "\U0001f600", "12 345", "<s>", "<|endoftext|>", "é ", ".", "\t", " x "]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "  ", "a", " a ", "a▁b is changed", "word " * 300, "x" * 500, *texts]


def unfolded(row) -> list:
    groups, i, j = [], 0, 0
    for n, m in zip(row.a_sizes, row.b_sizes):
        groups.append((row.a_ids[i : i + n], row.b_ids[j : j + m]))
        i, j = i + n, j + m
    assert (i, j) == (len(row.a_ids), len(row.b_ids))
    return groups


@pytest.mark.parametrize("part_bytes", [1 << 18, 37])
def test_groups_equal_those_of_whole_texts(spark, plain, part_bytes):
    texts = odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: unfolded(r) for r in align_tokens(rows, A, B, part_bytes=part_bytes).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == plain.groups(text)[0], repr(text)


def test_fragments_compose_in_any_order(plain):
    with open(A) as a, open(B, "rb") as b:
        words = Aligner(a.read(), b.read())
    pick, text = random.Random(1), " " + "".join(x for x in odd_texts()[7:40] if x)
    whole = text.encode()
    cuts = sorted(pick.sample(range(len(whole)), 40))
    parts = [Fragment.of(whole[i:j], words) for i, j in zip([0, *cuts], [*cuts, len(whole)])]
    while len(parts) > 1:
        i = pick.randrange(len(parts) - 1)
        parts[i : i + 2] = [parts[i].compose(parts[i + 1], words)]
    expected = plain.groups(text[1:])[0]
    assert parts[0].finish(words).a_ids.tolist() == [i for a, _ in expected for i in a]
    assert parts[0].finish(words).b_sizes.tolist() == [len(b) for _, b in expected]


def test_document_report(spark, plain, tmp_path):
    documents = duckdb.sql(f"SELECT text FROM '{sf_dir('sf0.001')}/documents.parquet' WHERE length(text) < 2000 LIMIT 60").fetchall()
    texts = [*odd_texts()[:60], *(t for t, in documents), "the cat", "the cat"]
    spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    aligned = [plain.groups(t) for t in texts]
    counts = Counter(link for _, links in aligned for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    expected = []
    for i, (groups, links) in enumerate(aligned):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append((
            i // 2, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    assert sorted(map(tuple, document_alignment(spark, str(tmp_path)).collect())) == sorted(expected)


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id int, text string"), A, B).collect() == []
