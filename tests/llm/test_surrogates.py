import re
import time

from quarry.llm import surrogates as module
from quarry.llm.surrogates import distinct_surrogates, find_entities, replace_personal_data

KEY = b"test"


def test_surrogates_are_coherent_and_keep_their_form(documents):
    # All persons, addresses and numbers are made up for the test.
    texts = [None, "", "Write to Ann.Lee7@mail.example.com or +1 (555) 555-0142. 4111 1111 1111 1111!",
             "ann.lee7@mail.example.com from 203.0.113.9", "Frau Müller rief an. Müller sagte: Herr Braun kommt.",
             "Госпожа Иванова", "version 1.2.3 of 2024"]
    got = {r.id: r for r in replace_personal_data(documents(texts), KEY).collect()}
    assert [got[k].n_replaced for k in range(7)] == [0, 0, 3, 2, 3, 1, 0]
    assert got[0].text is None and got[6].text == texts[6]
    new = got[2].text
    mail = find_entities(new)[0][3]
    assert mail in got[3].text and mail != "ann.lee7@mail.example.com"
    shape = lambda t: "".join("9" if c.isdigit() else c for c in t)
    assert shape(new[new.index("+"):]) == shape(texts[2][texts[2].index("+"):])
    card = [int(c) for c in new[new.rindex(". ") + 2:-1] if c.isdigit()]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(card))) % 10 == 0
    words = got[4].text.replace(":", "").replace(".", "").split()
    assert words[1] == words[4] and words[1].endswith("ia") and words[7].endswith("on") and "Müller" not in words
    assert got[5].text.endswith("ова") and "Иванова" not in got[5].text


def test_no_two_values_share_a_surrogate(spark):
    values = [("email", f"{a}@{b}.org") for a in "abcdefghijklmno" for b in "pqrstuvwxyz"]  # 165 of 676 possible
    drawn = distinct_surrogates(spark.createDataFrame(values, "kind string, value string"), KEY).collect()
    assert len({r.drawn for r in drawn}) == len(values) == len(drawn)
    assert not {r.drawn for r in drawn} & {v for _, v in values}
    assert max(r.attempt for r in drawn) > 0


def test_short_values_never_run_out_of_surrogates(spark):
    # All names and addresses are made up for the test.
    names = [("name", f"{gender}:{a}{b}{c}") for gender, first, rest in (("m", "BDFGKLMNPRST", "aeioudglmnrst"), ("f", "БВГДЗКЛМНПРС", "аеиоубгдлмнрс"))
             for a in first for b in rest for c in rest]  # 2,028 of each
    mails = [("email", f"{a}@{b}.org") for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    values = names + mails
    drawn = distinct_surrogates(spark.createDataFrame(values, "kind string, value string"), KEY).collect()
    assert len({(r.kind, r.drawn) for r in drawn}) == len(values) == len(drawn)
    assert not {r.drawn for r in drawn} & {v for _, v in values}


def test_names_with_particles_and_short_names_are_found():
    # All persons are made up for the test.
    names = {
        "Frau von Braun kam": ["Braun"], "Mr van der Berg": ["Berg"], "Señor de la Cruz": ["Cruz"], "Mr Li said": ["Li"], "Ms Wu.": ["Wu"],
        "Mr Jan van den Berg": ["Jan", "Berg"], "Herr von und zu Stein": ["Stein"], "Madame Le Pennec": ["Pennec"], "Mr Le said": ["Le"],
        "Frau Dr. Weber": ["Weber"], "Mr J. Smith's car": ["Smith"], "Ms O'Neill": ["O'Neill"], "Monsieur d'Aubigny": ["Aubigny"],
        "Herr Braun und Frau Weber": ["Braun", "Weber"], "Mr and Mrs Smith": ["Smith"], "Mr Li. The end": ["Li"],
        "weil Herr Braun den Vertrag las": ["Braun"], "die Frau zu Hause": [],
    }
    for text, expected in names.items():
        assert [text[start:end] for start, end, _, _ in find_entities(text)] == expected, text


def test_addresses_are_those_of_a_plain_pattern():
    # All addresses are made up for the test.
    plain = re.compile(r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)+")
    for text in ("a@b.org", "a@b.org+c@d.org", "x a.b@c-d.e.org, @ @@ f@g h@i.j@k.org", "é+1@ü.de.", "a@b.@c.d", "@a.b", "a@", ""):
        assert [text[a:b] for a, b in module._emails(text)] == plain.findall(text), text


def test_long_runs_take_no_long_time():
    for run in ("a" * 10**6, "7" * 10**6, "a." * 500_000, "Mr A" + "b" * 10**6):
        start = time.process_time()
        find_entities(f"{run}@ {run}")
        assert time.process_time() - start < 3


def test_numbers_that_are_nearly_used_up_still_get_surrogates(spark, monkeypatch):
    # With four of six digits replaced there are 10,000 numbers of the form, and all but a few occur.
    monkeypatch.setattr(module, "PHONE_DIGITS", 4)
    values = [("phone", f"49{k:04}") for k in range(9990)] + [("phone", "491234567"), ("ip", "10.0.0.1")]
    drawn = distinct_surrogates(spark.createDataFrame(values, "kind string, value string"), KEY).collect()
    assert len({r.drawn for r in drawn}) == len(values) and all(r.drawn != r.value for r in drawn)
    assert {r.attempt for r in drawn if len(r.value) == 6} == {module.FULL_POOL}
    assert module.surrogate(KEY, "ip", "10.1.2.3", module.FULL_POOL).startswith("10.")
