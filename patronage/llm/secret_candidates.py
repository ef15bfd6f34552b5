"""SQL builders that extract candidate secrets from text and compute their numeric features."""

from patronage.functions import text_literal

CONTEXT_CHARS = 48

# Context keywords that indicate a credential or a likely false positive.
SECRET_CUES = (
    r"passw(?:or)?d|passphrase|pwd|secret|token|credential|auth(?!or)|bearer|key"
)
HARMLESS_CUES = (
    r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|uuid|guid|id|public"
    r"|example|sample|dummy|fake|placeholder"
)

# Path patterns for tests and documentation, and for configuration files.
EXAMPLE_PATHS = r"test|spec|fixture|mock|example|sample|docs?/|readme|\.md$|\.lock$"
CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.ini$|\.properties$"
)

# Common words in placeholders, identifiers and prose about credentials.
DICTIONARY = """
    access account admin api application auth before cache change check client config connection
    current data database default define dummy empty enter env environ example expired factory fake
    false field file format from generate get handler header here hidden index input insert invalid
    item key list local login manager missing must name none null number optional options param pass
    password placeholder private process provider read redacted refresh remove replace request
    required reset response sample secret self server service session settings should store string
    test the this todo token true type undefined unknown update user value version with word your
""".split()

_WORD_START = r"(?<![A-Za-z0-9])"
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = rf"-----BEGIN {_KEY_LABEL}"
_KEY_BREAK = r"(?:\s|\\++[rn])"

_ASSIGNMENT_PATTERN = (
    rf"""[=:](?<=(?i:{SECRET_CUES})\w{{0,24}}["']?[ \t]{{0,4}}[=:])[=>]?[ \t]{{0,4}}"""
)

# Characters that terminate an unquoted value.
_SEPARATORS = r"""\s"'`,;"""
QUOTES = "\"'"


def _quoted_value_pattern(quote: str) -> str:
    """Build a regex that matches a quoted value up to its closing quote.

    An escaped quote closes the value only if no other quote follows. The match never extends into
    a private key or ends at the opening quote of the next assignment. This and the private key
    pattern use possessive quantifiers to avoid a regex stack overflow on long input.
    """
    lookahead = rf"(?!{_KEY_HEADER}|{_ASSIGNMENT_PATTERN}{quote}[^\s,;)}}\]])"
    char_patterns = (rf"\\[\\{quote}]|[^{quote}]", rf"[^{quote}]")
    return "|".join(
        rf"(?<={quote})(?:{lookahead}(?:{pattern})){{6,}}+(?={quote})"
        for pattern in char_patterns
    )


# Credential formats published by their issuers, which can be recognised without context.
KNOWN_SECRET_FORMATS = {
    "private_key": (
        rf"{_KEY_HEADER}(?:(?:[\w+/=\s:,\\]++|(?!-----(?:BEGIN|END) )-)*+-----END {_KEY_LABEL}"
        rf"|(?:{_KEY_BREAK}++[\w+/=]{{20,}}+)*+"
        rf"""(?:{_KEY_BREAK}++[\w+/=]++(?={_KEY_BREAK}*+["'](?!\w)))?)"""
    ),
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "github_token": r"(?:gh[pousr]|GH[POUSR]|github_pat)_\w{30,}+",
    "gitlab_token": r"glpat-[\w-]{20,}+",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "stripe_key": r"[sr]k_live_[A-Za-z0-9]{16,}+",
    "google_api_key": r"AIza[\w-]{35}",
    "web_token": r"eyJ[\w-]{8,4096}+\.[\w-]{8,}+\.[\w-]{8,}+",
}

# (prefix, value) patterns for secrets recognised by their preceding context. A private key in an
# assignment is matched by the private key format instead.
CONTEXTUAL_FORMATS = {
    "url_password": (r"://[^\s:/@]{0,64}+:", r"[^\s/@]{3,256}+(?=@)"),
    "assignment": (
        rf"{_ASSIGNMENT_PATTERN}[{QUOTES}]?",
        rf"(?:{'|'.join(map(_quoted_value_pattern, QUOTES))}|(?:(?!{_KEY_HEADER})[^{_SEPARATORS}]){{6,}}+)",
    ),
}

_LONG_STRING = r"(?=[\w+-]{24})(?=[A-Za-z_+-]{0,64}+\d)[\w+-]++"

# Separates a match's context prefix from its value. The prefix is empty for non-contextual formats.
_CONTEXT_PREFIX = (
    rf"""^(?:{CONTEXTUAL_FORMATS['url_password'][0]}|[=:][=>]?[ \t]{{0,4}}["']?)"""
)

CANDIDATE_PATTERN = "|".join(
    [
        *(prefix + value for prefix, value in CONTEXTUAL_FORMATS.values()),
        f"(?:{_WORD_START}|(?={_KEY_HEADER}))"
        f"(?:{'|'.join([*KNOWN_SECRET_FORMATS.values(), _LONG_STRING])})",
    ]
)


def _regexp_like_sql(text: str, pattern: str) -> str:
    return f"regexp_like({text}, {text_literal(pattern)})"


def _regexp_extract_all_sql(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {text_literal(pattern)}, 0)"


def has_candidate_sql(text: str) -> str:
    return _regexp_like_sql(text, CANDIDATE_PATTERN)


def has_parts_sql(candidate: str) -> str:
    """Build SQL to test if a :func:`segments_sql` struct is a quoted assignment with separators."""
    has_separator = _regexp_like_sql(f"{candidate}.value", f"[{_SEPARATORS}]")
    return f"{candidate}.kind = 'assignment' AND {has_separator}"


def segments_sql(text: str) -> str:
    """Build SQL to split text into an array of structs: ``plain`` text followed by a candidate.

    Each candidate has a ``value``, a ``kind``, and the context ``before`` and ``after`` it. The
    last struct holds the remaining text and has a null value and kind.
    """
    known_format_cases = " ".join(
        f"WHEN {_regexp_like_sql('part.match', f'^(?:{pattern})')} THEN '{kind}'"
        for kind, pattern in KNOWN_SECRET_FORMATS.items()
    )
    parts_sql = f"""transform(cut.gaps, (gap, i) -> named_struct(
        'gap', gap,
        'match', get(cut.matches, i),
        'lead', nvl(regexp_extract(get(cut.matches, i), {text_literal(_CONTEXT_PREFIX)}, 0), ''),
        'earlier', substring(nvl(get(cut.matches, i - 1), ''), -{CONTEXT_CHARS}),
        'after', substring(get(cut.gaps, i + 1), 1, {CONTEXT_CHARS})))"""
    segment_sql = f"""named_struct(
        'plain', part.gap || part.lead,
        'value', substring(part.match, length(part.lead) + 1),
        'kind', CASE WHEN startswith(part.lead, '://') THEN 'url_password'
                     WHEN part.lead != '' THEN 'assignment' {known_format_cases}
                     WHEN part.match IS NOT NULL THEN 'long_string' END,
        'before', substring(part.earlier || part.gap || part.lead, -{CONTEXT_CHARS}),
        'after', part.after)"""
    split_sql = f"""named_struct(
        'gaps', split({text}, {text_literal(CANDIDATE_PATTERN)}),
        'matches', {_regexp_extract_all_sql(text, CANDIDATE_PATTERN)})"""
    return f"transform(array({split_sql}), cut -> transform({parts_sql}, part -> {segment_sql}))[0]"


def features_sql(candidate: str, path: str) -> str:
    """Build SQL for the feature vector of a :func:`segments_sql` struct and its file path."""
    value = f"{candidate}.value"
    kind = f"{candidate}.kind"
    before, after = (
        f"lower(nvl({candidate}.{side}, ''))" for side in ("before", "after")
    )
    path = f"lower(nvl({path}, ''))"
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    harmless_pattern = rf"(?<![a-z])(?:{HARMLESS_CUES})(?![a-z])"

    def match_rate_sql(pattern: str) -> str:
        return f"size({_regexp_extract_all_sql(value, pattern)}) / length({value})"

    def has_preceding_cue_sql(cues: str, n_words: int) -> str:
        return _regexp_like_sql(
            before, rf"(?:{cues})\w*(?:\W+\w+){{0,{n_words - 1}}}\W*$"
        )

    features = {
        "length": f"length({value})",
        "class_changes": match_rate_sql(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_changes": match_rate_sql(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "runs_of_one_character": match_rate_sql(r"(.)(?=\1{3})"),
        "syllables": match_rate_sql(r"(?i)[g-np-tv-z](?=[aeiou])"),
        "capitals": match_rate_sql(r"[A-Z]"),
        "digits": match_rate_sql(r"[0-9]"),
        "separators": match_rate_sql(r"[-_./ ]"),
        "dictionary_coverage": f"length(array_join({_regexp_extract_all_sql(value, dictionary_pattern)}, '')) / length({value})",
        "is_reference": _regexp_like_sql(
            value, r"^(?:\$[{(A-Z]|\{\{|<|%[(A-Z])|^[\w.]+[(\[]"
        ),
        "is_issued": f"{kind} IN ({', '.join(map(text_literal, KNOWN_SECRET_FORMATS))})",
        "is_led": f"{kind} IN ({', '.join(map(text_literal, CONTEXTUAL_FORMATS))})",
        "secret_cue_before": has_preceding_cue_sql(SECRET_CUES, 3),
        "harmless_cue_before": has_preceding_cue_sql(harmless_pattern, 2),
        "harmless_cue_after": _regexp_like_sql(
            after, rf"^\W*(?:\w+\W+){{0,2}}{harmless_pattern}(?!\.\w)"
        ),
        "example_path": _regexp_like_sql(path, EXAMPLE_PATHS),
        "config_path": _regexp_like_sql(path, CONFIG_PATHS),
    }
    return f"array({', '.join(f'nvl(double({sql}), 0D)' for sql in features.values())})"
