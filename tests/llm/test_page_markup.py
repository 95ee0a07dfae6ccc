import random
import re
import time

from quotecraft.llm.language import declared_language, visible_text

MARKUP = re.compile(rb"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
DECLARED = re.compile(r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})\b")
PIECES = ["<script>", "</script >", "<STYLE a>", "</style>", "<scripts>", "<!--", "-->", "<b>", "<", ">", "word", " ", "<html ", 'lang="fr"', "lang = de", "<noscript", "é"]


def test_scan_equals_one_pattern_over_the_page():
    r = random.Random(3)
    for _ in range(20_000):
        page = "".join(r.choices(PIECES, k=r.randrange(12)))
        assert visible_text(page.encode()) == MARKUP.sub(b" ", page.encode()), page
        tag = DECLARED.search(page)
        assert declared_language(page) == (tag[1].lower() if tag else ""), page


def test_open_markup_is_read_once():
    start = time.process_time()
    for piece in ("<script> a ", "<!-- a ", "<", "<html lang ", "<style><noscript>", "<script <!--"):
        page = piece * (3_000_000 // len(piece))
        visible_text(page.encode())
        declared_language(page)
    declared_language("<html lang=" + " " * 1_000_000 + ">")
    assert time.process_time() - start < 60
