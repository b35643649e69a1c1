"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
import re
from collections import Counter

from pmforge.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts):
    """Word, form, root, n, n_near and form_n of every frequent word, from all pairs."""
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_forms_match_comparing_all_words(spark):
    rng = random.Random(0)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choice("aeirsnéÿ") for _ in range(rng.randrange(5, 10)))
        for n in (3_000, 600, 119, 20, 5, 4):  # each spelt worse than the one before
            counts[word] += n // rng.choice([1, 1, 2])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "é", word[i] * 2, "x" + word[i]]) + word[i + 1 :]
    long = "ab" * 3_000
    counts |= {long: 50, long[1:]: 7, "aaaaaa": 5, "aaaaaaa": 30, "aaaaaab": 30}
    rows = [(w, "mine") for w, n in counts.items() for _ in range(n)] + [(None, "mine")] * 9
    df = spark.createDataFrame(rows, "word string, n string")
    got = {tuple(r) for r in spelling.spelling_variants(df).collect()}
    expected = grouped(counts)
    assert got == expected
    assert any(root not in (w, form) for w, form, root, *_ in expected)  # some forms have forms themselves
    assert ("aaaaaa", "aaaaaaa", "aaaaaaa", 5, 2, 30) in got
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(make_documents, odd_texts):
    texts = odd_texts + ["Éternité;NAÏVETÉ2wording_wording œuvres", "short and sixsix", "x" * 50_000]
    documents = make_documents([(i, text, "s") for i, text in enumerate(texts)])
    lowered = lambda w: re.sub("[A-Z]+", lambda m: m[0].lower(), w)
    expected = Counter(
        (i, lowered(w)) for i, text in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(w) >= 6
    )
    assert Counter((r.doc_id, r.word) for r in spelling.document_words(documents).collect()) == expected
