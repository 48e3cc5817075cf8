"""Text statistics and outliers, repeated passages, and pseudonyms."""

import os
import re
import subprocess
import sys
from collections import Counter

from pyspark.sql import functions as F
from small_documents import table

from reelcast.llm.line_windows import drop_repeated_passages
from reelcast.llm.outliers import quality_rules, text_statistics
from reelcast.llm.pseudonyms import pseudonymize

SPACE = r"[\x20\x09-\x0D]+"


def counts(text):
    """The statistics, counted the plain way."""
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counts(spark, similar_texts, odd_documents):
    texts = similar_texts + ["a a a a a", "a b c a b c\nx\nx\n \n \nx", "é|漢 <b>\x0b#&  $", "a b a b", None, " lead\ttail "]
    rows = text_statistics(table(spark, texts)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.id: tuple(r[n] for n in names) for r in rows} == {i: counts(t) for i, t in enumerate(texts)}
    assert text_statistics(odd_documents).count() == odd_documents.count()


def test_outliers_of_their_own_group(spark):
    """Symbols are usual in one source and odd in the other. Ordinary documents stay."""
    import random
    rng = random.Random(1)
    prose = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(int(rng.lognormvariate(5.5, 0.5)) + 60))
    coded = lambda: " ".join(f"<w{rng.randrange(10 ** 6)}>#" for _ in range(int(rng.lognormvariate(5.5, 0.5)) + 60))
    rows = [(i, prose(), "en", "prose", 0) for i in range(400)] + [(1000 + i, coded(), "en", "code", 0) for i in range(400)]
    rows += [(2000 + i, coded(), "en", "prose", 0) for i in range(60)] + [(3000, "few words", None, None, 0), (3001, "w " * 500, "en", "prose", 0)]
    judged = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")).collect()}
    assert sum(judged[i].kept for i in range(400)) >= 398 and sum(judged[1000 + i].kept for i in range(400)) >= 398
    assert not any(judged[2000 + i].kept for i in range(60))
    assert judged[3000].base_failed and judged[3001].base_failed and not judged[3000].kept


def test_rules_on_odd_rows(spark, odd_documents):
    clashing = odd_documents.selectExpr("*", "1 id", "2 cell", "3 x0", "4 n_words", "5 kept")
    assert quality_rules(clashing).count() == odd_documents.count()
    assert quality_rules(odd_documents.limit(0)).count() == 0


def without_later_windows(texts):
    """Drop lines of windows seen before, in order of documents."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        full = [k for k, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            window = tuple(lines[k].strip(" \t\r\x0b\x0c") for k in (a, b, c))
            gone |= set(range(a, c + 1)) if window in seen else set()
            seen.add(window)
        out[i] = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_later_passages_go(spark):
    import random
    rng = random.Random(5)
    texts = ["\n".join(rng.choice(["a", "b", "c", "d e", "", " f", "f "] + [f"line {rng.randrange(40)}"] * 6) for _ in range(rng.randrange(40)))
             for _ in range(60)] + ["x\nx\nx\nx\nx", None, "", "\n\n\n"]
    rows = drop_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == without_later_windows(texts)
    for r in rows:
        if r.text:
            assert len(texts[r.doc_id].split("\n")) - len(r.text.split("\n")) == r.n_removed_lines


def test_passages_of_odd_rows(spark, odd_documents):
    clashing = odd_documents.selectExpr("*", "1 first", "2 cuts", "3 cut_id", "4 span")
    rows = drop_repeated_passages(clashing)
    assert rows.columns == [*clashing.columns, "n_removed_lines"]
    assert sorted(map(str, rows.select("doc_id", "text").collect())) == sorted(map(str, odd_documents.select("doc_id", "text").collect()))


# All personal data below are made up for the test.
PERSONAL = [
    ("ann.lee-7@mail.example.com", r"[a-z]{3}\.[a-z]{3}-\d@mail\.example\.com"), ("+1 (017) 555-7713", r"\+\d \(\d{3}\) \d{3}-\d{4}"),
    ("4539578763621486", r"\d{16}"), ("4111 1111 1111 1111", r"(\d{4} ){3}\d{4}"), ("97.51.17.173", r"(\d{1,3}\.){3}\d{1,3}"),
    ("1987-03-12", r"\d{4}-\d\d-\d\d"), ("b44e15e09fd311c3cf3163b66d5a9875b883d8ce", r"[0-9a-f]{40}"), ("219-09-9999", r"\d{3}-\d\d-\d{4}"),
]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_values_keep_format_and_stay_linked(spark):
    import datetime
    texts = [f"Of {v}, here ({v})!" for v, _ in PERSONAL] + [f"{v}" for v, _ in PERSONAL]
    rows = {r.doc_id: r for r in pseudonymize(table(spark, texts), "key").collect()}
    for k, (value, form) in enumerate(PERSONAL):
        new = rows[k + len(PERSONAL)].text
        assert new != value and re.fullmatch(form, new), (value, new)
        assert rows[k].text == f"Of {new}, here ({new})!" and rows[k].n_replaced == 2
        if form in (r"\d{16}", r"(\d{4} ){3}\d{4}"):
            assert luhn(new)
    datetime.date.fromisoformat(rows[5 + len(PERSONAL)].text)
    assert all(int(p) < 256 for p in rows[4 + len(PERSONAL)].text.split("."))
    other = {r.doc_id: r.text for r in pseudonymize(table(spark, texts), "another").collect()}
    assert all(other[k] != rows[k].text for k in other)


def test_cards_beside_other_numbers(spark):
    """The card numbers are well-known test numbers; what stands beside them is made up."""
    card, short = "4111 1111 1111 1111", "3782-822463-10005"
    texts = [card, short, f"card {card} 12/27", f"{card} 123", f"7 {card}-2027", f"{card} {short} 99", "4111111111111111 12/27"]
    new = [r.text for r in sorted(pseudonymize(table(spark, texts), "key").collect(), key=lambda r: r.doc_id)]
    a, b = new[:2]
    assert a != card and b != short and luhn(a) and luhn(b)
    assert new[2:6] == [f"card {a} 12/27", f"{a} 123", f"7 {a}-2027", f"{a} {b} 99"]
    assert re.fullmatch(r"\d{16} 12/27", new[6]) and "4111111111111111" not in new[6]


def test_different_dates_get_different_pseudonyms(spark):
    import datetime
    days = [(datetime.date(1990, 1, 1) + datetime.timedelta(k)).isoformat() for k in range(3000)]
    new = {r.text for r in pseudonymize(table(spark, days), "key").collect()}
    assert len(new) == len(days) and all("1800" <= d[:4] < "2200" for d in new)


def test_clean_texts_are_left_alone(spark, odd_documents):
    texts = ["Version 2.0, 3 of 4, 12345 and 4539578763621487", "1.2.3.4.5 and 300.1.1.1", "2023-02-30", "a @ b", None, "", "x" * 50_000 + "1@"]
    rows = sorted(pseudonymize(table(spark, texts), "key").collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == texts and all(r.n_replaced == 0 for r in rows)
    clashing = odd_documents.selectExpr("*", "1 found", "2 pseudonyms")
    assert pseudonymize(clashing, "key").columns == [*clashing.columns, "n_replaced"]
    assert pseudonymize(clashing, "key").count() == odd_documents.count()


def _one(text):
    return re.sub("[^0-9]", "", text)


def test_one_pseudonym_for_all_ways_to_write_a_value(spark):
    """Well-known test numbers and made-up addresses."""
    same = [["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["+1 415 555 0132", "+1-415-555-0132", "+1 (415) 555-0132"], ["Ann.B@x.org", "ann.b@x.org"]]
    texts = [t for group in same for t in group]
    new = [r.text for r in sorted(pseudonymize(table(spark, texts), "key").collect(), key=lambda r: r.doc_id)]
    assert len({_one(t) for t in new[:3]}) == 1 and len({_one(t) for t in new[3:6]}) == 1 and new[6] == new[7]
    for old, text in zip(texts[:6], new):
        assert re.sub("[0-9]", "0", old) == re.sub("[0-9]", "0", text) and old != text


def test_social_security_numbers_stay_valid(spark):
    """Made-up numbers."""
    texts = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 123, 665, 667, 899) for group in (1, 50, 99) for serial in range(1, 9999, 250)]
    new = [r.text for r in pseudonymize(table(spark, texts), "key").collect()]
    assert len(set(new)) == len(texts) and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}", t) for t in new)


def test_an_old_count_is_replaced(spark):
    docs = table(spark, ["ann@x.org"]).withColumn("n_replaced", F.lit("old"))
    out = pseudonymize(docs, "key")
    assert out.columns == docs.columns and out.first().n_replaced == 1


def test_the_event_log_has_no_key(tmp_path):
    """A run of its own, since a session's event log is set when it starts."""
    script = """
import sys
from reelcast.session import build_session
from reelcast.llm.pseudonyms import pseudonymize
spark = build_session("local[2]", "log", 2, {"spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + sys.argv[1]})
docs = spark.createDataFrame([(1, "ann@x.org 4111 1111 1111 1111")], "doc_id long, text string")
assert "ann" not in pseudonymize(docs, "key-that-nobody-may-see").first().text
spark.stop()
"""
    done = subprocess.run([sys.executable, "-c", script, str(tmp_path)], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    logs = [p.read_bytes() for p in tmp_path.rglob("*") if p.is_file()]
    assert sum(map(len, logs)) > 10_000 and not any(b"nobody-may-see" in log for log in logs)
