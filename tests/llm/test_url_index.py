"""The index of patterns against running every pattern on every address, all made up here."""

import random
import re

from dimloom.llm import url_rules
from dimloom.llm.url_rules import UrlRules


def test_index_finds_what_running_every_pattern_finds(tmp_path):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(3, 5))) for _ in range(2000)]
    word = lambda: rnd.choice(words)
    shapes = [lambda: f"/{word()}/{word()}/", lambda: f"^{word()}-{word()}^", lambda: f"||^{word()}.{word()}^", lambda: f"/{word()}/*/{word()}.html",
              lambda: f"?{word()}={word()}&", lambda: f"/{word()}_*.{word()}/"]
    listed = tmp_path / "rules.txt"
    listed.write_text("# made up\n\n" + "\n".join(rnd.choice(shapes)() for _ in range(3000)) + "\n")
    patterns = url_rules.read_patterns(str(listed))
    assert len(patterns) == 3000
    glue = lambda: rnd.choice("/-._?=&")
    urls = [f"http://{word()}.{word()}/" + "".join(word() + glue() for _ in range(rnd.randint(0, 8))) + rnd.choice(["", "html", "html/"]) for _ in range(1500)]
    urls += ["http://" + p.replace("*", "x").replace("||", "").replace("^", "") for p in rnd.sample(patterns, 300)]
    frequency = {w: rnd.randint(0, 50) for w in words}
    judge = UrlRules([], patterns, frequency)
    parts = {"*": ".*", "^": r"(?:(?<![a-z0-9])|(?![a-z0-9]))"}
    plain = [(re.compile("".join(parts.get(c) or re.escape(c) for c in p.removeprefix("||")), re.S), p.startswith("||")) for p in patterns]
    verdicts = []
    for url in urls:
        host = re.match("[^/?#]*", url[7:])[0]
        blocked = any(p.search(host if in_host else url) for p, in_host in plain)
        verdicts.append(blocked)
        assert judge(url)[3] == ("block" if blocked else "allow"), url
    assert 100 < sum(verdicts) < len(urls) - 100
