"""Java regular expressions and short word lists for PII detection."""

from typing import NamedTuple

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Amanda Ana Angela Anna Anne Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena "
        "Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía "
        "Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward "
        "François George Hans Henry Jacques James Javier John Jorge José Joseph Juan Jürgen Kevin Klaus Luis Matthew "
        "Michael Miguel Mohammed Nicolas Paul Pedro Peter Pierre Rahul Richard Robert Stefan Steven Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Gender-specific surname suffixes.
GENDERED_ENDING = (
    "(?:ова|ева|ина|ская|ов|ев|ин|ский|ova|ová|eva|ov|ev|ska|ski|dóttir|son|ου|ος|ης)"
)

# Character classes and their replacement alphabets. The first matching class is used.
CODE_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[a-f]", "abcdef"),
    ("[g-z]", "ghijklmnopqrstuvwxyz"),
    ("[A-F]", "ABCDEF"),
    ("[G-Z]", "GHIJKLMNOPQRSTUVWXYZ"),
)
WORD_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áäéèíóöúü"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرزسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלסעקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华伟芳"),
    (r"[\p{IsHiragana}\p{IsKatakana}]", "かきさしたちなにはまみやらり"),
    (r"\p{IsHangul}", "김이박최정강조윤장임민서준"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

_TITLE = r"(?:(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Srt?a|Sr)\.?|Miss|Herr|Frau|Madame|Monsieur|Señora?) "
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN = f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
_STREET_TYPE = "(?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? {0,3}[:=] {0,3}"""
_KEY_PREFIX = "(?:AKIA|gh[opsu]_|xox[abp]-|sk-|sk_live_)"


class PiiPattern(NamedTuple):
    """``mention`` matches PII in a text. ``parts`` splits a match into (preserved prefix, value to replace) pairs."""

    name: str
    mention: str
    parts: str = "()(.+)"


# If two patterns match at the same position, the first takes precedence.
PII_PATTERNS = (
    PiiPattern(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}_.%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    PiiPattern(
        "secret",
        rf"""{_SECRET_LABEL}(?:["'](?=[!-~]{{0,64}}[0-9A-Za-z])[!#-&(-~]{{6,}}+(?=["'])"""
        rf"|(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+)|{_KEY_PREFIX}(?=[\w-]{{0,64}}[0-9A-Z])[\w-]{{16,}}+",
        rf"""((?:{_SECRET_LABEL}["']?)?{_KEY_PREFIX}?)(.+)""",
    ),
    PiiPattern(
        "iban",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
    ),
    PiiPattern(
        "ipv6",
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}"
        rf"|(?=[A-Fa-f:]{{0,30}}\d)(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}})",
    ),
    PiiPattern("card", r"\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"),
    PiiPattern("national_id", r"\d{3}-\d{2}-\d{4}"),
    PiiPattern("ipv4", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    PiiPattern(
        "phone",
        r"(?=[\d+(])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14})",
        r"(\+\d{1,3}(?=\D)|\+\d|1(?=\D)|)(.+)",
    ),
    PiiPattern("street", rf"\d{{1,5}}+[A-Za-z]? (?:{_NAME} ){{1,3}}{_STREET_TYPE}"),
    PiiPattern(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? \p{{Lu}})"
        rf"(?:{_TITLE}{_NAME}(?: (?:\p{{Lu}}\. )?{_NAME}){{0,2}}|{_GIVEN}(?: {_GIVEN}| \p{{Lu}}\.)? {_NAME})",
        rf"((?:^{_TITLE})?\P{{L}}*)(\p{{L}}+)",
    ),
)

WORD_START = r"(?<![\p{LC}\p{N}])"
WORD_END = r"(?![\p{LC}\p{N}])"
ANY_MENTION = "|".join(pattern.mention for pattern in PII_PATTERNS)
