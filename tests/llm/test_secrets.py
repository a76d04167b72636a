import hashlib
import random
import re

from fleetpulse.llm.secrets import BASE_KINDS, BlobLedger, KINDS, find_secrets, redact_secrets, secret_report

SCHEMA = "doc_id long, text string, blob int"
PLAIN = {
    "assign": r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def plain_report(text):
    spans = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            if len(match[2 if kind == "assign" else 1]) >= LEAST[kind]:
                spans.append((match.start(), number, f"{kind}:{match.start()}:{match.end()}"))
    joined = ",".join(span for _, _, span in sorted(spans))
    return (*(sum(n == k for _, k, _ in spans) for n in range(3)), hashlib.sha256(joined.encode()).hexdigest()), joined


def texts():
    """Made-up texts; none of the credentials in them is real."""
    pick = random.Random(1)
    parts = ["token = \"", "password:", "PassWd='", "api_key=", "APIKEY : ", "secret", "token:token:abcdef", "AKIA", "AKIA" + "A1" * 9,
             "deadbeef", "0123456789abcdef" * 3, " ", "\n", "é", "😀", "x", "abc/def+g==", "'", "=", "tokens", "K"]
    return ["".join(pick.choices(parts, k=pick.choice([1, 5, 40]))) for _ in range(300)] + ["", None, " ", "token=abcdef"]


def test_report_equals_a_plain_search(spark):
    docs = dict(enumerate(texts() + texts()[:50]))
    frame = spark.createDataFrame([(key, text, 1) for key, text in docs.items()], SCHEMA)
    got = {r.doc_id: r for r in secret_report(frame).collect()}
    assert len(got) == len(docs)
    for key, text in docs.items():
        digest, spans = plain_report(text)
        assert tuple(got[key])[1:5] == digest, text
        assert [s for s in got[key].spans.split(",") if s.split(":")[0] in PLAIN] == [s for s in spans.split(",") if s]


def test_fixed_shapes_are_found_and_redacted(spark):
    made_up = {"private_key": "-----BEGIN RSA PRIVATE KEY-----", "host_token": "ghp_" + "a1B2" * 9, "chat_token": "xoxb-1234567890-ab",
               "cloud_key": "AIza" + "Ab_12" * 7, "payment_key": "sk_live_" + "0a" * 8,
               "web_token": "eyJ" + "a" * 12 + "." + "b" * 12 + "." + "c" * 12, "url_password": "://user:pass@"}
    docs = spark.createDataFrame([(n, f"see {text} here", 1) for n, text in enumerate(made_up.values())] + [(99, "token = x", 1), (100, None, 1)], SCHEMA)
    got = {r.doc_id: r.spans for r in secret_report(docs).collect()}
    assert got == {**{n: f"{kind}:4:{4 + len(text)}" for n, (kind, text) in enumerate(made_up.items())}, 99: "", 100: ""}
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {**{n: "see [secret] here" for n in range(7)}, 99: "token = x", 100: None}


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys: the bodies are random letters.
    pick = random.Random(2)
    line = lambda size=64: "".join(pick.choices("ABCXYZabcxyz0189+/", k=size))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = [line(), line(20) + "AKIA" + "A1" * 9 + line(22), "0123456789abcdef" * 4, line(9) + "="]
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-256-CBC,00FF\n\n"
    whole = "\n".join([begin, *body, end])
    keys = [whole, whole.replace("\n", "\r\n"), whole.replace("\n", "\\n"), whole.replace("\n", " "), begin + "\n" + headers + whole[len(begin) + 1:],
            "\n".join([begin, *body]), "\\n".join([begin, *body]), begin + "\n" + headers + "\n".join(body),
            whole.replace("RSA ", "PGP ").replace("KEY-", "KEY BLOCK-"), begin + "\n" + line() * 3000 + "\n" + end]
    docs = [(n, f"before token: {key}\nand after, -----", 1) for n, key in enumerate(keys)]
    frame = spark.createDataFrame(docs, SCHEMA)
    assert {r.text for r in redact_secrets(frame).collect()} == {"before [secret]\nand after, -----"}
    spans = {r.doc_id: r.spans.split(",") for r in secret_report(frame).collect()}
    assert all(f"private_key:14:{14 + len(key)}" in spans[n] for n, key in enumerate(keys))


def test_no_character_of_any_span_survives(spark):
    """Made-up credentials that overlap, touch and repeat; the columns have names that the scan uses itself."""
    docs = [(n, text, n) for n, text in enumerate(texts() + ["secret://admin:hunter2@vault", "a token=abcdef"])]
    schema = "blob long, text string, kept int, row int, _key int"
    frame = spark.createDataFrame([(n, text, k, 7, 8) for n, text, k in docs], schema)
    spans = {r.doc_id: r.spans for r in find_secrets(frame, id_col="blob").collect()}
    got = {row.blob: row for row in redact_secrets(frame).collect()}
    assert len(got) == len(docs) and got[len(docs) - 2].text == "[secret]vault"
    for n, text, k in docs:
        hidden = {at for span in spans[n] for at in range(span.start, span.end)}
        want = "".join("\0" if at in hidden else letter for at, letter in enumerate(text or ""))
        assert got[n].text == (text if text is None else re.sub("\0+", "[secret]", want))
        assert tuple(got[n])[2:] == (k, 7, 8)


def test_only_unseen_blobs_and_rules_are_scanned(spark, tmp_path):
    folder = str(tmp_path / "ledger")
    first = spark.createDataFrame([(1, "token=abcdef", 1), (2, "token=abcdef", 1), (3, "plain", 1)], SCHEMA)
    second = first.union(spark.createDataFrame([(1, "token=abcdefgh", 1), (None, None, 1)], SCHEMA))
    scans = lambda: spark.read.parquet(f"{folder}/scans").count()
    assert find_secrets(first, folder).count() == 3 and scans() == 2
    got = find_secrets(second, folder)
    assert sorted((r.doc_id or 0, len(r.spans)) for r in got.collect()) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 0)] and scans() == 4
    find_secrets(second, folder)
    assert scans() == 4
    find_secrets(second, folder, BASE_KINDS)
    assert scans() == 8
    assert BlobLedger(spark, folder).findings(KINDS).count() == 2
    assert find_secrets(first.limit(0), folder).count() == 0
