"""Java regular expressions for detecting personal data (PII). Every quantifier that could backtrack is bounded."""

from __future__ import annotations

from itertools import chain

# Common given names by script and gender. Names that are also everyday words, such as Mark, are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """alice amelia anna barbara camille carmen charlotte claire elizabeth emily emma fatima
        hannah isabel jane jennifer jessica julia laura linda lucía margaret maria marie mary maría monika olivia
        patricia priya sabine sarah sofia sophie susan""".split(),
    (
        "Latin",
        "male",
    ): """ahmed andrew antonio carlos charles daniel david edward françois george hans henry jacques
        james javier john joseph josé juan klaus luis matthew michael miguel paul peter pierre richard robert
        stefan steven thomas william wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("Greek", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    ("Greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
    ("Arabic", "female"): "خديجة زينب سارة عائشة فاطمة مريم".split(),
    ("Arabic", "male"): "أحمد إبراهيم خالد محمد مصطفى يوسف".split(),
    ("Hebrew", "female"): "אסתר לאה מרים רבקה רחל שרה".split(),
    ("Hebrew", "male"): "אברהם דוד יוסף יעקב יצחק משה".split(),
    ("Devanagari", "female"): "अनीता गीता नेहा प्रिया सीता सुनीता".split(),
    ("Devanagari", "male"): "अमित अनिल राजेश राहुल संजय सुरेश".split(),
}
LISTED_NAMES = list(chain.from_iterable(GIVEN_NAMES.values()))


def _build_title_pattern(abbreviations: str, full_titles: str = "") -> str:
    """Build a regex matching titles in their usual case or in uppercase. Uppercase abbreviations require a full stop."""
    short_forms = (rf"{title}\.?|{title.upper()}\." for title in abbreviations.split())
    long_forms = (
        form
        for title in full_titles.split()
        for form in (title, title.capitalize(), title.upper())
    )
    return "|".join(dict.fromkeys(chain(short_forms, long_forms)))


# Honorifics, grouped by the gender they imply.
FEMALE_TITLE = f"(?:Miss|{_build_title_pattern('Mrs Ms Mme Sra', 'Frau Madame Señora госпожа κυρία السيدة גברת श्रीमती')})"
MALE_TITLE = f"(?:{_build_title_pattern('Mr Sr', 'Herr Monsieur Señor господин κύριος السيد מר श्री')})"
TITLE = f"(?:{FEMALE_TITLE}|{MALE_TITLE}|{_build_title_pattern('Dr Prof')})"

# Self-introduction phrases. The first lookbehind is a cheap check that skips the second at the start of a sentence.
_NAME_INTRO_LOOKBEHIND = r"(?<=\p{L} )(?<=(?iu:my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|меня зовут) )"

# Letters and combining marks of the uncased scripts: Hebrew, Arabic and Devanagari.
_UNCASED_CHARS = r"\u05D0-\u05EA\u0621-\u0652\u0900-\u0963"
UNCASED_WORD = rf"[{_UNCASED_CHARS}]{{2,}}+(?!\p{{L}})"
_CAPITALISED_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?!\p{L})"
CASED_WORD = rf"(?:{_CAPITALISED_WORD}|(?:O')?\p{{Lu}}{{2,}}+(?!\p{{L}}))"
# Surname particles, and stop words that end a name even when capitalised in a headline.
_PARTICLE = r"(?:(?:van de[nr]|de l(?:as?|os)|van|von|de|del|della|da|di|dos|du|ten|ter|bin|bint|ibn) |[ae]l-|d')?"
_NAME_STOP_WORD = (
    r"(?i:the|and|or|of|in|on|at|to|for|from|with|is|was|has|und|et)(?!\p{L})"
)
_NAME_PART = (
    rf"(?:\p{{Lu}}\.[ -]?)*+{_PARTICLE}(?!{TITLE} |{_NAME_STOP_WORD}){CASED_WORD}(?!\d)"
)
# Any whole word or initial that could belong to a name.
NAME_WORD = (
    rf"(?=[\p{{Lu}}{_UNCASED_CHARS}])(?<![\w\p{{L}}\p{{M}}])"
    rf"(?:{CASED_WORD}|{UNCASED_WORD}|\p{{Lu}}(?=\.[ -]?{_PARTICLE}\p{{Lu}}))"
)
_LISTED_NAME_PATTERN = "|".join(name.capitalize() for name in LISTED_NAMES)
# An uppercase letter or a title's first letter. A single Greek-to-Devanagari range check rejects most positions faster.
_PERSON_LOOKAHEAD = r"(?=[\p{Lu}Ͱ-ॿ])(?=[\p{Lu}гκاגמश])"
# Capitalised words after titles, a listed given name or an introduction. Uncased scripts don't indicate where
# a name ends, so for those, match a title, any listed given names, and one more word.
PERSON = (
    rf"{_PERSON_LOOKAHEAD}(?<![\p{{L}}\p{{M}}\p{{N}}])"
    rf"(?:(?:(?:{TITLE} ){{1,3}}+|(?:{_LISTED_NAME_PATTERN}|(?=.\p{{Lu}})(?:{_LISTED_NAME_PATTERN.upper()}))[ -]|{_NAME_INTRO_LOOKBEHIND})"
    rf"{_NAME_PART}(?:[ -]{_NAME_PART})*+"
    rf"|(?!\p{{Lu}}){TITLE} (?:(?:{_LISTED_NAME_PATTERN}) (?={UNCASED_WORD}))*+{UNCASED_WORD})"
)

# Street types that follow the street name, precede it, or form a compound word with it.
_STREET_SUFFIX = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Terrace"
_STREET_PREFIX = "[Rr]ue|[Aa]venue|[Bb]oulevard|Calle|Avenida"
_STREET_COMPOUND_SUFFIX = "straße|strasse|gasse|allee|weg"
_STREET_NAME_TERMINATOR = (
    rf"(?:{_STREET_SUFFIX}|{_STREET_PREFIX})(?!\p{{L}})|{_NAME_STOP_WORD}"
)
_STREET_NAME = (
    rf"{_CAPITALISED_WORD}(?:[ -](?!{_STREET_NAME_TERMINATOR}){_CAPITALISED_WORD})*+"
)
_PREFIXED_STREET = rf"(?:{_STREET_PREFIX}) (?:(?:de la|del|des|de|du) )?{_STREET_NAME}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Za-z]?"
# The identifying parts of an address: the house number and the street name, excluding the street type.
ADDRESS_PART = (
    rf"\d+|(?!(?:{_STREET_SUFFIX})$|^(?:{_STREET_PREFIX}) |(?<=[\d,] )(?:{_STREET_PREFIX}) )"
    rf"\p{{Lu}}[\p{{L}}']+?(?=(?:{_STREET_COMPOUND_SUFFIX})?(?![\p{{L}}']))"
)

# Phrases that precede a date of birth. Other dates aren't treated as PII.
_BIRTH_DATE_LOOKBEHIND = r"(?<=\b(?iu:born|born on|date of birth|birth date|dob|geboren am|née? le|nacid[oa] el):? )"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}+"
_YEAR = r"(?:19|20)\d\d"
# Supported date formats, as Spark datetime patterns. The first match is used.
DATE_FORMATS = (
    *(
        "yyyy-MM-dd",
        "MM/dd/yyyy",
        "M/d/yyyy",
        "dd/MM/yyyy",
        "d/M/yyyy",
        "dd.MM.yyyy",
        "d.M.yyyy",
    ),
    *("MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "d MMM yyyy"),
)

# Well-known prefixes of provider access keys and JSON Web Tokens.
KEY_PREFIX = r"(?:A[KS]IA|AIza|gh[pousr]_|xox[abprs]-|sk_live_|sk-|eyJ)"
_ASSIGNMENT_LOOKBEHIND = r"""(?<=(?i:{})["']? ?[:=] ?["']?)""".format
_VALUE_START = r"""(?<=[=:"']|[=:] )"""
# Six characters or more, up to the last letter or digit before a space, a quote or a separator.
_PASSWORD = r"""(?=[^\s"'&;,]{5,127}\w)(?:[^\w\s"'&;,]*+\w++)++"""
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_DIGIT = "[0-9A-Fa-f]"
# Exclude version and section numbers, which can look like IP addresses.
_NOT_AFTER_VERSION_LABEL = (
    r"(?<!\b(?i:version|ver\.?|v|release|build|section|chapter):? )"
)

# Secrets detectable only from context: the body of a private key, an HTTP credential, a password in a URL.
_PRIVATE_KEY = (
    r"(?<=-----)(?<=BEGIN [A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----)"
    r"(?:(?:[^-]++|-(?!----))++(?=-----END)|(?:\s++[A-Za-z0-9+/=]{16,}+)++)"
)
_CREDENTIAL = (
    r"""(?<=earer |asic |oken )(?:(?<=(?i:authorization["']?: ?["']?(?:bearer|basic|token)) )(?=\S{8})"""
    r"|(?<=Bearer )(?=\S{20}))[\w~+/-]++(?:\.[\w~+/-]++)*+"
)
_URL_PASSWORD = r"(?<=:)(?=[^\s/@]{1,128}+@)(?<=://[^\s:/@]{0,64}:)[^\s/]{1,128}(?=@)"

# Tried in this order at each position. Card numbers needn't have a valid check digit, since a mistyped one still leaks data,
# but those without the usual sixteen digits must start with a bank issuer prefix.
ENTITIES = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": (
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{4}\d{6}[A-Z0-9]{1,20}"
        r"| [A-Z0-9]{4} \d[A-Z0-9]{3}(?: [A-Z0-9]{4}){0,5} (?=[A-Z]{0,3}\d)[A-Z0-9]{1,4})"
    ),
    "card": r"(?<!\d\.)(?:\d{16}|[3-6]\d{13,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": (
        rf"(?:{_HEX_DIGIT}{{1,4}}:){{7}}{_HEX_DIGIT}{{1,4}}"
        rf"|(?:(?:{_HEX_DIGIT}{{1,4}}:){{2,6}}|[23Ff](?={_HEX_DIGIT}{{0,2}}\d){_HEX_DIGIT}{{3}}:)(?::{_HEX_DIGIT}{{1,4}}){{1,6}}"
    ),
    "mac": rf"(?:{_HEX_DIGIT}{{2}}:){{5}}{_HEX_DIGIT}{{2}}",
    # North American and international numbers, plus French, British and German numbers with a leading zero.
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){9,14}(?!\.\d)"
        r"|(?<!\d[ .,/-])(?:0[1-9](?:[ .-]\d\d){4}|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?|[ -]))"
        r"(?:\d{6,8}|\d{3,4}[ -]\d{3,4}|\d{2,4}(?: \d\d){2,3}))(?![.,]\d)"
    ),
    "address": (
        rf"{_HOUSE_NUMBER}(?: (?:The|(?!{_NAME_STOP_WORD}){_STREET_NAME}) (?:{_STREET_SUFFIX})|,? {_PREFIXED_STREET})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_COMPOUND_SUFFIX})|(?=Calle|Avenida){_PREFIXED_STREET},?) {_HOUSE_NUMBER}"
        r"(?![ .-]?\d|[\w.+-]{0,128}+@)"
    ),
    "birth_date": rf"{_YEAR}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|{_MONTH} \d\d?, |\d\d? {_MONTH} ){_YEAR}",
    "secret": (
        rf"{KEY_PREFIX}(?=[a-z_-]{{0,64}}+[A-Z0-9])[\w-]{{16,}}+(?:\.[\w-]{{8,}}+){{0,2}}"
        rf"""|{_VALUE_START}{_ASSIGNMENT_LOOKBEHIND("password|passwd")}{_PASSWORD}"""
        rf"|(?=[A-Za-z+/_-]{{0,64}}+\d){_ASSIGNMENT_LOOKBEHIND('token|secret|password|passwd|key')}[\w+/-]{{8,}}+"
    ),
}
# Lookbehinds that a match must satisfy to count as an entity.
_CONTEXT_PATTERNS = {
    "ipv4": _NOT_AFTER_VERSION_LABEL,
    "birth_date": _BIRTH_DATE_LOOKBEHIND,
}
# Every entity has a digit, an at sign or a colon within or just after its first word, has a known prefix
# or starts a value. Checking this first avoids running the full patterns on ordinary words.
_CANDIDATE_PREFILTER = rf"(?=[\p{{L}}._%+/(-]{{0,128}}+(?:[\p{{N}}@:]| \d)|{KEY_PREFIX}|Calle|Avenida|{_VALUE_START})"
_ENTITIES_WITH_CONTEXT = "|".join(
    f"{_CONTEXT_PATTERNS.get(kind, '')}(?:{pattern})"
    for kind, pattern in ENTITIES.items()
)
_PREFIXED_SECRETS = rf"(?<=[:-]|[rcn] )(?:{_PRIVATE_KEY}|{_CREDENTIAL}|{_URL_PASSWORD})"
ANY_ENTITY = rf"(?<!\w)(?:{_PREFIXED_SECRETS}|{_CANDIDATE_PREFILTER}(?:{_ENTITIES_WITH_CONTEXT}))(?!\w)"
