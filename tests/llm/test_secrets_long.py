"""Known shapes against Python's patterns, and very long runs of key characters, all made up for the test."""

import random
import re
import string

from paylens.llm import secrets

BASE = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def test_known_shapes_equal_python_patterns(docs_of):
    rng = random.Random(4)
    parts = ["token=", "Secret : ", "API_KEY='", "passwd", "=", " ", "\n", "é", "😀", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "x", "-", "pass.word/12"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(400)] + ["0123456789abcdef " * 400]
    got = {r.doc_id: r for r in secrets.secrets(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        found = sorted((m.start(), k, m.end()) for k, (pattern, fits) in enumerate(BASE.values()) for m in pattern.finditer(text) if fits(m))
        known = [f"{list(BASE)[k]}:{start}:{end}" for start, k, end in found]
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("entropy")] == known


def test_very_long_runs(docs_of):
    rng = random.Random(5)
    random_run = "".join(rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(300_000))
    texts = [random_run, "ab-cd_" * 30_000 + "z1", "0123456789abcdef " * 20_000]
    got = {r.doc_id: r for r in secrets.secrets(docs_of(texts)).collect()}
    assert got[0].spans == "entropy:0:300000"
    assert got[1].spans == ""
    assert got[2].n_hex == 20_000 and got[2].n_entropy == 0
