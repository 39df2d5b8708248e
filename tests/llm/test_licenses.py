import re

from pricebands.llm.licenses import find_notices
from tests.llm.tables import ODD_TEXTS, documents

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, name) for name, p in PHRASES.items() for i in range(len(words)) if words[i:i + len(p)] == p)


def test_basic_phrases_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "Released under the MIT License.", "MIT License, mit-license; MIT\nlicense", "license mit", "MIT Licenses",
             "the GNU General Public License, version 3", "Apache License " * 40, "lmit license", "MİT license", "mit"]
    docs = documents(spark, texts).withColumnRenamed("source", "notices")
    for row in find_notices(docs).collect():
        basic = sorted((n.at, n.label) for n in row.notices if n.basic)
        assert (row.n_words, basic) == brute(texts[row.doc_id])
    assert find_notices(docs.limit(0)).count() == 0


def test_score_is_the_share_of_words_in_place(spark):
    texts = ["Released under the MIT License", "MIT License", "licensed under CC BY-NC 4.0"]
    notices = [r.notices for r in find_notices(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [[(n.label, n.score) for n in found] for found in notices] == [[("mit", 1.0)], [("mit", 0.4)], [("cc-by-nc", 1.0)]]
