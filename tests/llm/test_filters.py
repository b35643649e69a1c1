"""URL, licence, toxicity and line filters, and source mixing. All texts are made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from pmforge.llm import licenses, lines, mixing, toxicity, urls
from pmforge.llm.license_notices import NOTICES
from pmforge.llm.words import ascii_words

RULES = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/")]


def test_longest_rule_decides(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://WWW.Example.NET/en/x?y=/z#q": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, None),
        "x?y://É.ORG?://z/": ("É.org", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "x") for i, url in enumerate(cases)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, label string"), RULES).collect()
    for row in found:
        *parts, verdict = cases[rows[row.page_id][1]]
        assert [row.host, row.path, row.rule] == parts and row.verdict in ("block", "allow")
        assert verdict in (None, row.verdict)
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_trees_learn_how_blocked_urls_look(spark):
    rng = random.Random(0)
    def url(spam, host):
        tail = "".join(rng.choice("0123456789") for _ in range(30)) + "?a=1&b=2&c=3" if spam else "about/us"
        return f"http://{host}/{'' if spam else 'en/'}{tail}"
    rows = [(i, url(i % 2 == 1, "example.net")) for i in range(300)] + [(1000 + i, url(i % 2 == 1, "b.test")) for i in range(50)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).where("page_id >= 1000")
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in found.collect())


def test_looks_count_more_than_the_ending_of_a_domain(spark):
    """Rules block nearly all known .com hosts and allow nearly all .org ones; unknown hosts of both are of either kind."""
    rng = random.Random(1)
    hosts = [f"site{i}.{'com' if i % 2 else 'org'}" for i in range(12)]
    rules = [urls.Rule("block" if host.endswith("com") != (i < 4) else "allow", host, "/") for i, host in enumerate(hosts)]
    def url(spam, host):
        tail = "".join(rng.choice("0123456789abcdef") for _ in range(40)) + "?a=1&b=2" if spam else f"{rng.choice(['about', 'news'])}/us"
        return f"http://{host}/{tail}"
    rows = [(i, url(rules[i % 12].verdict == "block", hosts[i % 12])) for i in range(600)]
    unknown = [(1000 + i, url(i % 3 == 0, f"new{i % 20}.{'com' if i % 2 else 'org'}")) for i in range(300)]
    rows += unknown + [(2000, "http://new.com/" + "a" * 100_000)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("page_id between 1000 and 1999")
    right = sum((r.verdict == "block") == (r.page_id % 3 == 1) for r in found.collect())
    assert right >= 0.95 * len(unknown)  # allowing all would be right for two in three


def test_phrases_and_notices(make_documents, odd_texts):
    phrases = [(ascii_words(text.encode()), label) for text, label in licenses.PHRASES.items()]
    rng = random.Random(3)
    vocabulary = "mit apache general public license the under licensed gnu x".split()
    texts = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(40)] + odd_texts
    texts += [None, "Under the MIT-License!", "mit\nLICENSE mit license"]
    found = {r.doc_id: r for r in licenses.scan_licenses(make_documents([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = ascii_words(text.encode() if text else None)
        starts = [(k, label) for p, label in phrases for k in range(len(words)) if words[k : k + len(p)] == p]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert row.first_word == min((k for k, _ in starts), default=None)
        assert row.last_word == max((k for k, _ in starts), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in starts}))


def test_every_notice_is_found_with_words_changed():
    scanner = licenses.NoticeScanner()
    for label, texts in NOTICES.items():
        for text in texts:
            assert label in scanner.describe(f"Intro. {text} Outro.".encode())["labels"].split(",")
    changed = NOTICES["bsd"][0].replace("binary forms", "object forms")
    found = scanner.describe(changed.encode())
    assert found["labels"] == "bsd" and 0.75 < found["score"] < 1


def test_later_paragraphs_tell_their_licence():
    """Each disclaimer gets its own label only, although they share most of their words."""
    shared = (
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    )
    texts = [(label, text) for label in ("bsd", "isc", "unlicense", "mit") for text in NOTICES[label][1:]]
    texts += [("mit", shared.format("AUTHORS OR COPYRIGHT HOLDERS")), ("unlicense", shared.format("AUTHORS"))]
    scanner = licenses.NoticeScanner()
    assert len(texts) == 13
    assert [scanner.describe(text.encode())["labels"] for _, text in texts] == [label for label, _ in texts]


@pytest.fixture
def labelled(spark, make_documents, odd_texts):
    rng = random.Random(4)
    plain = lambda: " ".join(f"w{rng.randrange(400)}" for _ in range(80))
    rows = [(i, plain() + (f" grumpf{rng.choice('abc')}" if i % 5 == 0 else ""), "s") for i in range(900)]
    rows += [(1000 + i, t, "s") for i, t in enumerate(odd_texts)]
    labels = [(i, int(i % 5 == 0)) for i in range(900)] + [(1000, 0), (1001, None)]
    return make_documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_toxic_documents_are_found(labelled):
    documents, labels = labelled
    found = toxicity.score_toxicity(documents, labels).collect()
    assert len(found) == 905 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 900]
    right = sum(r.predicted == (r.doc_id % 5 == 0) for r in held)
    assert len(held) > 250 and right >= 0.98 * len(held)


def test_every_telling_term_counts(spark, make_documents):
    """Two hundred insults, each in three toxic examples only, are all known afterwards."""
    rng = random.Random(6)
    insults = [f"{a}{b}zz" for a in "bcdfghjklmnpqrst" for b in "aeiouxyvwzkqj"][:200]
    plain = lambda: " ".join(f"{rng.randrange(10**6):06}" for _ in range(12))
    ids = [i for i in range(20_000) if zlib.crc32(str(i).encode()) % 3 != 1][:6_000]
    examples = [(i, plain() + (f" {insults[k // 3]}" if k < 600 else ""), "s") for k, i in enumerate(ids)]
    new = [(20_000 + k, f"{plain()} {insult}", "s") for k, insult in enumerate(insults)]
    labels = spark.createDataFrame([(i, int(k < 600)) for k, i in enumerate(ids)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(make_documents(examples + new), labels).where("doc_id >= 20000").collect()
    assert len(found) == 200 and all(r.predicted == 1 for r in found)


def test_pairs_of_terms_count(spark, make_documents):
    """Either word alone is toxic, both together are harmless: no sum of single weights says so."""
    rng = random.Random(7)
    kinds = [rng.choice(["", "", "", "", "", "", "grumpf", "snarl", "grumpf snarl"]) for _ in range(3_000)]
    rows = [(i, " ".join([*(f"w{rng.randrange(400)}" for _ in range(20)), kind]), "s") for i, kind in enumerate(kinds)]
    labels = spark.createDataFrame([(i, int(kind in ("grumpf", "snarl"))) for i, kind in enumerate(kinds)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(make_documents(rows), labels).where("held_out").collect()
    assert {kinds[r.doc_id] for r in found} == {"", "grumpf", "snarl", "grumpf snarl"}
    assert all(r.predicted == (kinds[r.doc_id] in ("grumpf", "snarl")) for r in found)


def test_words_that_tell_only_in_pairs(spark, make_documents):
    """Exactly one of two words is toxic, and all four cases are equally common: neither word tells anything by itself."""
    rng = random.Random(8)
    kinds = [rng.choice(["", "grumpf", "snarl", "grumpf snarl"]) for _ in range(6_000)]
    rows = [(i, " ".join([*(f"w{rng.randrange(400)}" for _ in range(20)), kind]), "s") for i, kind in enumerate(kinds)]
    labels = spark.createDataFrame([(i, int(kind in ("grumpf", "snarl"))) for i, kind in enumerate(kinds)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(make_documents(rows), labels).where("held_out").collect()
    assert len(found) > 1_900 and all(r.predicted == (kinds[r.doc_id] in ("grumpf", "snarl")) for r in found)


def test_toxicity_without_labels(labelled):
    documents, labels = labelled
    assert max(r.score for r in toxicity.score_toxicity(documents, labels.limit(0)).collect()) < 1e-9
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0


def test_shared_lines_stay_once(make_documents, odd_texts):
    notice = "This notice stands on many sites"
    rows = [(i, f"own text of page {i}\n  {notice}\t\nshort", f"site{i % 6}") for i in range(1, 13)]
    few = [(20 + i, "a line that only four sites share", f"site{i % 4}") for i in range(40)]
    odd = [(100 + i, t, None) for i, t in enumerate(odd_texts)]
    documents = make_documents(rows + few + odd)
    found = {r.doc_id: r for r in lines.without_widespread_lines(documents).collect()}
    assert len(found) == len(rows + few + odd)
    assert [i for i in range(1, 13) if notice in found[i].text] == [1]
    assert found[1].text.endswith("short") and found[1].n_removed == 0
    assert found[2].text == "own text of page 2" and found[2].n_chars == len(found[2].text)
    assert all(found[d].text == t and found[d].n_removed == 0 for d, t, _ in few + odd)
    assert lines.without_widespread_lines(make_documents([])).count() == 0


def test_short_shared_lines_go_too(make_documents):
    """One word, three words and a sentence without spaces; blank lines are no text to remove."""
    shared = ["Menu", "All rights reserved.", "版权所有,未经许可不得转载。"]
    rows = [(i, "\n".join([f"page {i}", "", *shared, "\u3000", "end " * i]), f"site{i}") for i in range(1, 6)]
    found = {r.doc_id: r for r in lines.without_widespread_lines(make_documents(rows)).collect()}
    assert found[1].text == rows[0][1]
    assert all(found[i].text == f"page {i}\n\n\u3000\n" + "end " * i and found[i].n_removed == 3 for i in range(2, 6))


PROGRAM = """import os
import sys

def total(rows):
    result = 0
    for row in rows:
        if row.valid:
            result = result + row.size
        else:
            return None
    return result

if __name__ == "__main__":
    print(total(sys.argv))
"""
BRACES = "int main() {\n  if (x) {\n    return 1;\n  }\n  else {\n    return 0;\n  }\n}"


def test_programs_stay_whole(make_documents):
    rows = [(10 * i + k, f"{text}\n# {i}", f"site{i}") for i in range(7) for k, text in enumerate((PROGRAM, BRACES))]
    found = lines.without_widespread_lines(make_documents(rows)).collect()
    assert {r.doc_id: r.text for r in found} == {i: text for i, text, _ in rows}
    assert all(r.n_removed == 0 for r in found)


def plain_line_dedup(rows):
    """Text and number of removed lines of each (doc_id, text, site) row."""
    worded = lambda text: [(i, line.strip(" \t\r")) for i, line in enumerate(text.split("\n")) if re.search(r"[^\W_]", line)]
    sites, first = {}, {}
    for doc_id, text, site in sorted(rows):
        for _, line in worded(text):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, doc_id)
    result = {}
    for doc_id, text, _ in rows:
        mine, gone = worded(text), set()
        shared = [len(sites[line]) >= 5 for _, line in mine]
        for k, (i, line) in enumerate(mine):
            beside = k in (0, len(mine) - 1) or shared[k - 1] or shared[k + 1]
            if shared[k] and first[line] != doc_id and (beside or len(line.split()) >= 5):
                gone.add(i)
        result[doc_id] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone), len(gone)
    return result


def test_lines_go_like_in_plain_python(make_documents):
    rng = random.Random(9)
    pool = ["Menu", "Home", "---", "", "  All rights reserved.\t", "See our terms of use and privacy", "Log in here now", "***"]
    rows = []
    for i in range(200):
        own = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([2, 6]))) for _ in range(4)]
        text = "\n".join(rng.choice(pool) if rng.random() < 0.4 else rng.choice(own) for _ in range(rng.randrange(1, 12)))
        rows.append((i, text, f"site{rng.randrange(9)}"))
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.without_widespread_lines(make_documents(rows)).collect()}
    expected = plain_line_dedup(rows)
    assert found == expected and sum(n for _, n in expected.values()) > 100


def test_mix_meets_targets(make_documents, odd_texts):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(1, 40), "c" if i % 3 else "b") for i in range(300)]
    rows += [(1000, "only two", "a"), (1001, "three words here", None)] + [(2000 + i, t, "b") for i, t in enumerate(odd_texts)]
    rows += [rows[7], rows[7]]
    found = mixing.mix_sources(mixing.with_sizes(make_documents(rows))).collect()
    total = sum(r["size"] for r in found)
    assert total == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in rows)
    taken, target, own = Counter(), {}, Counter()
    for r in found:
        taken[r.source] += r.taken
        own[r.source] += r["size"]
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert target["a"] == 6 and target[None] == 9  # three times their size
    assert sum(target.values()) == pytest.approx(total)
    limited = target["b"] == 3 * own["b"] or target["c"] == 3 * own["c"]
    assert limited or target["c"] / target["b"] == pytest.approx(3 / 2)
    assert all(taken[s] == round(target[s]) for s in target)
    again = mixing.mix_sources(mixing.with_sizes(make_documents(rows[::-1]))).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in found)
    assert mixing.mix_sources(mixing.with_sizes(make_documents([]))).count() == 0
