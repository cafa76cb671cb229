import re
from collections import Counter

from rosterlink.llm import quality


def counted(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {
        i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def test_measures_equal_a_count_word_by_word(make_docs, prose):
    texts = [
        None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e f", "x " * 40, "#a\n\n#a\n #a\n$ %",
        "tab\there\x0bnew\x0cpage\r\nend", "a b c", prose(300), prose(50) + "\n" + "same line here\n" * 4, "w " * 30_000,
    ]
    rows = quality.measure(make_docs(enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"])
        assert got == counted(texts[row["row"]["doc_id"]]), row["row"]["doc_id"]


def test_outliers_go_and_usual_texts_stay(make_docs, prose):
    usual = [(i, prose(60 + i)) for i in range(60)]
    # Made-up junk: each word followed by symbols; too few words; one phrase over and over.
    junk = [(100, " ".join(w + "***" for w in prose(80).split())), (101, "too short"), (102, "buy it now or never " * 9)]
    docs = make_docs([*usual, *junk, (0, usual[0][1]), (None, usual[1][1])])
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=lambda i: -1 if i is None else i)
    assert ids == [None, 0, *range(60)]


def test_no_documents(make_docs):
    assert quality.good_documents(make_docs([(1, "a")]).limit(0)).count() == 0
