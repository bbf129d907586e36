"""Bootstrap training data for the secret scanner, for use until human-reviewed findings are available.

The rules weakly label a sample of the corpus. Synthetic credentials and hard negatives from a seeded generator cover
the formats that the rules miss. None of the synthetic values is a real credential.
"""

import base64
import random
import re
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from pannier.frames import create_small_df
from pannier.llm.rows import select_texts
from pannier.llm.secret_rules import (
    find_candidate_spans,
    extract_context,
    find_credential_values,
)

FINDING_SCHEMA = "before STRING, candidate STRING, after STRING, is_secret BOOLEAN"

# Token prefixes used by common services.
TOKEN_PREFIXES = (
    "",
    "",
    "",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
    "eyJ",
)

# Text that typically precedes a credential or a hard negative, respectively.
SECRET_CONTEXT_PREFIXES = (
    "Authorization: Bearer ",
    "Basic ",
    "X-Auth-Key: ",
    "pwd: ",
    "passphrase is ",
    "access_key = ",
    "key=",
)
BENIGN_CONTEXT_PREFIXES = (
    "request id: ",
    "order no. ",
    "version ",
    "import ",
    "https://example.",
    "name = ",
    "def ",
    "see ",
)

# Keywords and separators that precede a user-chosen password, and non-secret values that appear in its place.
PASSWORD_NAMES = (
    "password",
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "passcode",
    "secret",
    "db_password",
)
PASSWORD_SEPARATORS = (": ", ": ", "=", "=", " = ", " is ", '": ')
PLACEHOLDERS = """
    required missing invalid expired empty wrong incorrect not too the a stored hidden set optional changed
    null None true false ******** <password> <hidden> ${PASSWORD} $SECRET {{password}} %s ... [redacted]
""".split()
VARIABLE_TEMPLATES = ("$%s", "${%s}", "<%s>", "{{%s}}", "[%s]")

# Common words in identifiers, paths and URLs.
NAME_PARTS = """
    get set add new read write load save open close create update delete find parse build start stop check send user
    file name path data list item value index count table query string number buffer stream client server request
    response config manager factory handler element object class function window button image report release test
    docs src main lib http json html by to from with of id max min length width height script style default exception
""".split()

# Onsets, nuclei and codas for generating synthetic syllables.
SYLLABLE_PARTS = (
    [*"bcdfghklmnprstvw", "th", "st"],
    [*"aeeiou", "ou", "ea"],
    [*"nrstdl", "ng", "", "", "", ""],
)

# Human-written text splits into a few long segments, whereas random strings split into many short ones.
NATURAL_SEGMENT_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
NATURAL_CHARS_PER_SEGMENT = 5


def bootstrap_findings(
    docs: DataFrame,
    max_documents: int = 5_000,
    num_synthetic: int = 6_000,
    seed: int = 0,
) -> DataFrame:
    """Label candidates in a hash-based sample of up to ``max_documents`` documents, and add ``num_synthetic`` more.

    Rule matches are labelled as secrets. Other candidates are labelled benign if they look like natural text and don't
    follow a credential keyword, and are dropped otherwise. Half of the synthetic findings are training examples for
    the password model and have ``is_password`` set.
    """
    texts = select_texts(docs)
    sampled_ids = (
        texts.select("doc_id")
        .distinct()
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_documents)
    )
    labelled = texts.join(broadcast(sampled_ids), "doc_id").mapInArrow(
        _label_with_rules, FINDING_SCHEMA
    )
    tokens = create_small_df(
        docs.sparkSession,
        generate_synthetic_findings(num_synthetic - num_synthetic // 2, seed),
        FINDING_SCHEMA,
    )
    passwords = create_small_df(
        docs.sparkSession,
        generate_synthetic_passwords(num_synthetic // 2, seed),
        FINDING_SCHEMA,
    )
    return (
        labelled.union(tokens)
        .selectExpr("*", "false AS is_password")
        .union(passwords.selectExpr("*", "true"))
    )


def generate_synthetic_findings(
    count: int, seed: int
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield findings, half of them secrets. Some follow a prefix that hints at the label; the rest are in plain prose."""
    rng = random.Random(seed)
    for i in range(count):
        is_secret = i % 2 == 0
        prefix = (
            rng.choice(
                SECRET_CONTEXT_PREFIXES if is_secret else BENIGN_CONTEXT_PREFIXES
            )
            if rng.random() < 0.4
            else ""
        )
        quote = rng.choice(["", "", "", '"', "'"])
        delimiter = rng.choice([" ", " ", ". ", ", ", "\n", "@", "(", ""])
        candidate = _random_credential(rng) if is_secret else _random_hard_negative(rng)
        yield _random_prose(rng) + prefix + quote, candidate, quote + delimiter + (
            delimiter and _random_prose(rng)
        ), is_secret


def generate_synthetic_passwords(
    count: int, seed: int
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield findings that follow a password keyword: half realistic user-chosen passwords and half placeholders."""
    rng = random.Random(seed)
    for i in range(count):
        is_secret = i % 2 == 0
        name = rng.choice(PASSWORD_NAMES)
        prefix = rng.choice([name, name, name.title(), name.upper()]) + rng.choice(
            PASSWORD_SEPARATORS
        )
        quote = rng.choice(["", "", "", '"', "'"])
        delimiter = rng.choice(" \n")
        candidate = (
            _random_password(rng, bool(quote))
            if is_secret
            else _random_placeholder(rng)
        )
        yield _random_prose(
            rng
        ) + prefix + quote, candidate, quote + delimiter + _random_prose(rng), is_secret


def _label_with_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = []
        for text in batch["text"].to_pylist():
            credential_spans = find_credential_values(text)
            for span in find_candidate_spans(text):
                before, candidate, after = extract_context(text, span)
                is_natural = len(
                    NATURAL_SEGMENT_PATTERN.findall(candidate)
                ) * NATURAL_CHARS_PER_SEGMENT <= len(candidate)
                if (is_rule_match := span.kind != "model") or (
                    is_natural and span[1:] not in credential_spans
                ):
                    findings.append(
                        {
                            "before": before,
                            "candidate": candidate,
                            "after": after,
                            "is_secret": is_rule_match,
                        }
                    )
        if findings:
            yield pa.RecordBatch.from_pylist(findings)


def _random_credential(rng: random.Random) -> str:
    letters_and_digits = string.ascii_letters + string.digits
    alphabets = [letters_and_digits] * 3 + [
        letters_and_digits + "_-",
        letters_and_digits[26:],
    ]
    alphabet = rng.choice([*alphabets, string.ascii_lowercase + string.digits])
    token = rng.choice(TOKEN_PREFIXES) + "".join(
        rng.choices(alphabet, k=rng.randint(16, 48))
    )
    return (
        token
        if rng.random() < 0.8
        else base64.b64encode(rng.randbytes(rng.randint(14, 40))).decode()
    )


def _random_password(rng: random.Random, is_quoted: bool) -> str:
    word = _random_word(rng)
    number = str(rng.randrange(10 ** rng.randint(1, 4)))
    return rng.choice(
        [
            word
            + number
            + "".join(
                rng.choices(string.ascii_lowercase + string.digits, k=rng.randint(0, 3))
            ),
            word.title().translate(str.maketrans("aeo", "@30"))
            + rng.choice("!#$%&*?")
            + number,
            "".join(
                rng.choices(
                    string.ascii_letters + string.digits + "!#$%&*?@",
                    k=rng.randint(6, 14),
                )
            ),
            rng.choice(["", "-", " " * is_quoted]).join(
                _random_word(rng) for _ in range(rng.randint(3, 5))
            ),
        ]
    )


def _random_placeholder(rng: random.Random) -> str:
    name = rng.choice([_random_word(rng), rng.choice(PASSWORD_NAMES)])
    return rng.choice(
        [
            rng.choice(PLACEHOLDERS),
            rng.choice(VARIABLE_TEMPLATES) % rng.choice([name, name.upper()]),
        ]
    )


def _random_hard_negative(rng: random.Random) -> str:
    parts = [_random_word(rng) for _ in range(rng.randint(3, 5))]
    number = rng.randrange(10 ** rng.randint(1, 6))
    date = f"20{rng.randrange(30):02}-{rng.randint(1, 12):02}-17"
    return rng.choice(
        [
            parts[0] + "".join(map(str.title, parts[1:])),
            "".join(map(str.title, parts)) + rng.choice(["", str(number)]),
            rng.choice("_-/").join([*parts, rng.choice(["", "v"]) + str(number)]),
            "_".join(parts).upper() + f"_{number}",
            "".join(parts[:3]) + str(number),
            f"com/{parts[0]}/{date.replace('-', '/')}/{'-'.join(parts[1:])}",
            f"{date}T{rng.randrange(24):02}",
            f"{parts[0][:3].upper()}-{date[:4]}-{number:06}",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )


def _random_word(rng: random.Random) -> str:
    if rng.random() < 0.6:
        return rng.choice(NAME_PARTS)
    return "".join(rng.choice(sounds) for sounds in SYLLABLE_PARTS * 3)[
        rng.randint(0, 4) :
    ]


def _random_prose(rng: random.Random) -> str:
    return "".join(
        _random_word(rng) + rng.choice([" "] * 8 + [", ", ".\n"])
        for _ in range(rng.choice([0, 1, 6, 6, 6]))
    )
