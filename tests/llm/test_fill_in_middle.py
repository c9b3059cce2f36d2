import hashlib
import re

import pytest

from quarry.llm import fill_in_middle as module


def plainly(i, text, percent, spm_percent):
    """Output, form and part lengths of one text, by plain string operations."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return text, "plain", None, None, len(units)
    if h4 % 100 < spm_percent:
        return f"<S>{s}<P>{p}<M>{m}", "spm", len(p), len(m), len(units)
    return f"<P>{p}<S>{s}<M>{m}", "psm", len(p), len(m), len(units)


@pytest.mark.parametrize("piece_bytes, percent", [(16_384, 100), (3, 60)])
def test_texts_are_rearranged_and_restored(documents, monkeypatch, piece_bytes, percent):
    monkeypatch.setattr(module, "PIECE_BYTES", piece_bytes)
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\r\nbé\n漢字 😀\nlast", "has <M> in it\nx\n", "<P>", "ends with <S", "P> starts\nso",
             "a <P\n> b\n", "x\n" * 40, "long line " * 3000 + "\nand\nmore\n", "same\ntext\n", "same\ntext\n"]
    texts += [f"line {k}\n" * (k % 9) + "end" * (k % 2) for k in range(60)]
    ids = [*range(len(texts) - 2), 3, None]
    pieces = module.fill_in_middle(documents(texts, ids), percent=percent)
    want = {k: plainly(i, t, percent, 50) for k, (i, t) in enumerate(zip(ids, texts))}

    both = module.joined_texts(pieces).collect()
    assert sorted(((r.id, r.text, r.form) for r in both), key=repr) == sorted(
        ((i, want[k][0], want[k][1]) for k, i in enumerate(ids)), key=repr)
    assert {r.form for r in both} == {"plain", "psm", "spm"}
    back = module.joined_texts(module.restore(pieces)).collect()
    assert sorted(((r.id, r.text) for r in back), key=repr) == sorted(((i, t or "") for i, t in zip(ids, texts)), key=repr)

    facts = {(r.id, r.form, r.prefix_chars, r.middle_chars, r.n) for r in pieces.collect()}
    assert facts == {(i, *want[k][1:]) for k, i in enumerate(ids)}
    digests = module.with_digests(pieces, "sha").where("sha is not null").collect()
    assert sorted(r.sha for r in digests) == sorted(hashlib.sha256(w[0].encode()).hexdigest() for w in want.values())


def test_empty_table(documents):
    pieces = module.fill_in_middle(documents([]))
    assert module.joined_texts(module.restore(pieces)).collect() == []
