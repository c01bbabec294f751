"""Token alignment against plain loops over every token pair."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wardrobe.llm import alignment, pieces

TEXTS = ["", None, "a▁b", "two words", "two words", "café déjà 1234 \n\n  x", "中文 \U0001f600 <s> <|endoftext|>",
         " lead", "unbelievable tokenizers " * 40, "\tThe  end. "]


def spans(ends):
    return [*zip([0, *ends], ends)]


@given(st.lists(st.integers(1, 4), min_size=1), st.lists(st.integers(1, 4), min_size=1), st.integers(1, 9))
def test_merge_path_equals_all_pairs(a, b, size):
    a, b = np.cumsum(a), np.cumsum(b)
    a, b = np.union1d(a[a < b[-1]], b[-1]), np.union1d(b[b < b[-1]], b[-1])
    found = [*alignment.overlaps(a, b, size)]
    links = [(i, j) for f in found for i, j in zip(f[0].tolist(), f[1].tolist())]
    assert links == [(i, j) for i, (s, t) in enumerate(spans(a)) for j, (u, v) in enumerate(spans(b)) if s < v and u < t]
    assert sum(f[2].sum() for f in found) == len(np.intersect1d(a, b))
    assert max(len(f[0]) for f in found) <= size + 1


def brute_force(texts, folder):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, digest."""
    a_coder = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces.MODEL_FILE))
    spelled = {i: t for t, i in alignment.byte_tokens({k: v for k, v in a_coder.get_vocab().items() if v != 50256}).items()}
    out, links, totals = [], [], Counter()
    for text in texts:
        a = a_coder.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_coder.encode(text or "")
        parts_b = [bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_coder.id_to_piece(i)]]
        if b"".join(parts_b) != (" " + (text or "")).encode():
            a, b, parts_b = [], [], []
        ends_a = np.cumsum([len(spelled[i]) for i in a]).tolist()
        ends_b = np.cumsum([len(p) for p in parts_b]).tolist()
        own = [(x, y) for x, (s, t) in zip(a, spans(ends_a)) for y, (u, v) in zip(b, spans(ends_b)) if s < v and u < t]
        shared = sorted({*ends_a} & {*ends_b})
        groups = [f"{','.join(str(x) for x, e in zip(a, ends_a) if s < e <= t)}|"
                  f"{','.join(str(y) for y, e in zip(b, ends_b) if s < e <= t)}" for s, t in spans(shared)]
        links.append(own)
        totals.update(own)
        out.append([len(a), len(b), len(shared), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    most = Counter()
    for (_, y), n in totals.items():
        most[y] = max(most[y], n)
    return [(*o[:4], sum(totals[p] == most[p[1]] for p in own), sum(totals[p] for p in own), o[4]) for o, own in zip(out, links)]


def test_documents_equal_brute_force(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i if i else None, t, 5) for i, t in enumerate(TEXTS * 2)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in alignment.document_alignment(spark, str(tmp_path)).collect()]
    wanted = [(r[0], *w) for r, w in zip(rows, brute_force([r[1] for r in rows], folder))]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_long_text_in_small_pieces_and_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, pieces.MODEL_FILE)
    both = alignment.aligner(*(open(p, "rb").read() for p in paths))
    texts = ["some longer texts, cut anywhere " * 3000, None, "short"]
    assert both.align(texts, 100) == both.align(texts)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(alignment.align_documents(none, *paths)).count() == 0
