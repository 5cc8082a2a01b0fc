"""Porter2 stems of words from the published Snowball sample vocabulary."""

from __future__ import annotations

import pytest

from ratewise.functions.stemming import stem

CASES = {
    "consign": "consign", "consigned": "consign", "consigning": "consign", "consignment": "consign",
    "consistency": "consist", "consistently": "consist", "consolation": "consol", "consolatory": "consolatori",
    "console": "consol", "consolidate": "consolid", "consolingly": "consol", "consonant": "conson",
    "conspicuous": "conspicu", "conspiracy": "conspiraci", "conspirator": "conspir", "constable": "constabl",
    "constance": "constanc", "constancy": "constanc", "knackeries": "knackeri", "knave": "knave",
    "knavish": "knavish", "kneaded": "knead", "knee": "knee", "kneeling": "kneel", "knees": "knee",
    "knightly": "knight", "knitted": "knit", "knitting": "knit", "knives": "knive", "knocker": "knocker",
    "knopp": "knopp", "caresses": "caress", "ponies": "poni", "ties": "tie", "cries": "cri",
    "running": "run", "happily": "happili", "generously": "generous", "skies": "sky", "news": "news",
    "hoped": "hope", "hopping": "hop", "luxuriated": "luxuri", "gas": "gas", "gaps": "gap", "kiwis": "kiwi",
    "cafés": "café", "обувь": "обувь", "shoes": "shoe", "dresses": "dress", "quickly": "quick",
    "by": "by", "say": "say", "sayings": "say", "succeeding": "succeed", "innings": "inning",
}


@pytest.mark.parametrize("word,expected", sorted(CASES.items()))
def test_stem(word, expected):
    assert stem(word) == expected
