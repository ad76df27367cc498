"""Synthetic labelled findings for bootstrapping the model until reviewed findings are available.

All values are randomly generated to match publicly documented formats. None is a real credential.
"""

import random
import re
import string
from collections.abc import Iterator

# In a template, "{kind:n}" or "{kind:n-m}" expands to n (or n to m) random characters of an alphabet.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": "etaoinshrdlucmfwypvbgk",
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "url": string.ascii_letters + string.digits + "_-",
    "base64": string.ascii_letters + string.digits + "+/",
    "prose": "eeettaaooinnshrdlucmwgbé      ,.\nTE",
    "symbol": "!#$%&*@^~?",
    "typed": string.ascii_letters + string.digits + "!#$%&*@^~?+-_",
    "mark": string.punctuation + "  ",
}
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+):(\d+)(?:-(\d+))?\}")

# Keys identifiable by their prefix, regardless of context.
_KNOWN_SECRET_TEMPLATES = (
    "ghp_{alnum:36}",
    "gho_{alnum:36}",
    "github_pat_{alnum:22}_{alnum:59}",
    "glpat-{url:20}",
    "xoxb-{digit:12}-{digit:13}-{alnum:24}",
    "sk_live_{alnum:24-34}",
    "sk-{alnum:32-48}",
    "AIza{url:35}",
    "AKIA{upper:16}",
    "ASIA{upper:16}",
    "npm_{alnum:36}",
    "hf_{alnum:34}",
    "SG.{url:22}.{url:43}",
    "eyJ{url:17-33}.eyJ{url:20-90}.{url:43}",
)
# Random strings that can be secrets or digests, depending on the preceding text.
_AMBIGUOUS_TEMPLATES = (
    "{hex:20-64}",
    "{HEX:20-64}",
    "{alnum:12-48}",
    "{url:16-60}",
    "{base64:22-86}==",
    "{base64:40}",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
)
# User-chosen values that can be passwords or ordinary settings, depending on the key name.
_COMPLEX_PASSWORD_TEMPLATES = (
    "{alnum:8-11}",
    "{typed:8-24}",
    "{upper:1}{lower:5-9}{digit:1-4}{symbol:1-2}",
    "{lower:6-10}{digit:2-4}",
)
_PASSWORD_TEMPLATES = (
    *_COMPLEX_PASSWORD_TEMPLATES,
    "{lower:8-16}",
    "{lower:16-32}",
    "{digit:8-11}",
)
_WORD_TEMPLATES = ("{lower:8-14}", "{lower:7-12}", "{upper:1}{lower:7-12}")
_ADDRESS_TEMPLATES = (
    "{lower:3-8}.{lower:3-8}{digit:0-2}@{lower:4-8}.com",
    "https://{lower:4-9}.org/{lower:2-8}",
    "//{lower:4-9}.com/{lower:2-8}?{lower:1-4}={digit:1-4}",
)
# Numbers, dates, versions, identifiers and addresses.
_BENIGN_TEMPLATES = (
    "{digit:12-20}",
    "{digit:4}-{digit:4}-{digit:4}-{digit:4}",
    "+{digit:1-2}-{digit:3}-{digit:3}-{digit:4}",
    "{digit:2-3}.{digit:2-3}.{digit:2-3}.{digit:3}",
    "20{digit:2}-0{digit:1}-{digit:2}T{digit:2}",
    "{lower:4-9}-{digit:1}.{digit:1-2}.{digit:1-2}.tar.gz",
    "get{upper:1}{lower:4-8}By{upper:1}{lower:3-8}",
    "{lower:5-12}{upper:1}{lower:6-12}",
    "{lower:4-8}_{lower:4-8}_v{digit:1-2}",
    "{lower:3-8}{digit:1-2}.{lower:5-8}.com",
    "//{lower:3-9}.{lower:3-9}.org/{lower:2-8}/{digit:1-6}",
    "/{lower:3-6}/{lower:3-8}{digit:1}/{lower:4-9}.{lower:2-3}",
)
_SECRET_PREFIXES = (
    "Authorization: Bearer ",
    "Authorization: Basic ",
    "X-Api-Key: ",
    "access_key = '",
    'private_key: "',
    "SECRET_KEY=",
    "SECRET_ACCESS_KEY=",
    "DB_PASS=",
    "pwd=",
    "auth: ",
    "credentials = ",
    "?key=",
    "the password is ",
    "my api key is ",
    'token = "',
    'TOKEN = "',
    '"client_secret": "',
    "PRIVATE KEY-----\n",
)
_PASSWORD_PREFIXES = (
    "DB_PASS=",
    "{upper:2-6}_PASS=",
    "{lower:2-6}_pass = '",
    "pwd=",
    "PWD=",
    '"pwd": "',
    "SECRET_KEY=",
    'secret_key = "',
    "password=",
    "password: ",
    "PASSWORD=",
    "passwd = ",
    "passphrase: ",
)
_SETTING_PREFIXES = (
    "{lower:3-9}=",
    "{lower:3-9}: ",
    "{lower:3-9} = ",
    "{lower:3-9} = '",
    '"{lower:3-9}": "',
    "{upper:1}{lower:3-9}: ",
    "{upper:2-6}_{upper:3-6}=",
    "DB_NAME=",
    "username=",
)
# Secret-related keywords that are just prose when followed by an ordinary word.
_PROSE_PREFIXES = (
    "key ",
    "key is ",
    "secret ",
    "token ",
    "password ",
    "pass ",
    "basic ",
    "bearer ",
)
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    "sha1=",
    "md5 ",
    "checksum = '",
    'ETag: "',
    "request_id=",
    '"id": "',
    "uuid: ",
    "revision ",
    "order number ",
    "trace ",
    "image/png;base64,",
)


def generate_synthetic_findings(
    count: int, seed: int = 0
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield synthetic findings as ``(text_before, value, text_after, is_secret)`` tuples."""
    rng = random.Random(seed)

    def render_template(template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            length = rng.randint(int(match[2]), int(match[3] or match[2]))
            return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

        return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)

    neutral_prefixes = ("", "", "{mark:1-4} ", '{lower:3-8} = "', "{lower:2-6}@")
    cases = (
        (_KNOWN_SECRET_TEMPLATES, neutral_prefixes, True),
        (_KNOWN_SECRET_TEMPLATES + 4 * _AMBIGUOUS_TEMPLATES, _SECRET_PREFIXES, True),
        (_AMBIGUOUS_TEMPLATES, _DIGEST_PREFIXES, False),
        (_BENIGN_TEMPLATES, neutral_prefixes, False),
        (_KNOWN_SECRET_TEMPLATES, _SETTING_PREFIXES + _PROSE_PREFIXES, True),
        (_PASSWORD_TEMPLATES, _PASSWORD_PREFIXES, True),
        (
            _COMPLEX_PASSWORD_TEMPLATES,
            [prefix for prefix in _SECRET_PREFIXES if "\n" not in prefix],
            True,
        ),
        (
            _PASSWORD_TEMPLATES
            + _WORD_TEMPLATES
            + _ADDRESS_TEMPLATES
            + _BENIGN_TEMPLATES,
            _SETTING_PREFIXES,
            False,
        ),
        (_WORD_TEMPLATES, _PROSE_PREFIXES, False),
    )
    for _ in range(count):
        templates, prefixes, is_secret = rng.choice(cases)
        prefix = render_template(rng.choice(prefixes))
        closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
        text_before = (
            rng.choice(
                ("", render_template("{prose:0-30} "), render_template("{prose:30} "))
            )
            + prefix
        )
        text_after = closing_quote + rng.choice(
            ("", render_template("{mark:0-3} {prose:8}"), render_template(" {prose:8}"))
        )
        yield text_before, render_template(rng.choice(templates)), text_after, is_secret
