"""Gazetteers used by the labeling functions. Each is a string of whitespace-separated, lower-case entries."""

# Common given names in English, German, French and Spanish. Names that are also everyday words are excluded.
GIVEN_NAMES = """
    alejandro alice amanda ana andrea andreas andrew anna anne anthony antonio barbara camille carlos carmen catherine
    charles christopher claire daniel david elena elizabeth emily emma francisco george hannah hans isabel isabelle
    james jane javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen katharina kevin klaus laura
    linda lisa louis lucía luis lukas manuel margaret maria maría marie martin mary matthew michael michel miguel
    monika nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre richard robert sabine sarah
    sophie stefan steven susan thomas ursula william wolfgang
"""

# Common family names in the same languages.
FAMILY_NAMES = """
    anderson becker bernard davis dubois dupont durand fernández fischer garcia garcía gonzález harris hernández
    hoffmann jackson johnson jones laurent lefebvre leroy lópez martínez meyer miller moore moreau müller pérez
    robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson
"""

# Personal email providers.
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo"
)

# Street types and their abbreviations.
STREET_TYPES = "allee ave avenida avenue blvd boulevard calle drive lane plaza rd road rue st straße street weg"

# Words that indicate a place, an organisation or a role-based email address rather than a person.
IMPERSONAL_WORDS = """
    airport avenue bank church city college company corporation county foundation hospital hotel inc info institute
    lake library ltd museum noreply park press river road san santa school station street support university
"""

# Context words that typically precede each kind of PII.
CUES = {
    "email": "contact correo courriel e-mail email mail reach write",
    "ip": "address client host ip login server",
    "card": "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "insurance security ssn taxpayer",
    "iban": "account compte cuenta iban konto transfer",
    "birth_date": "birth birthday born dob geboren nacida nacido né née",
    "address": "address adresse dirección lives living resides wohnt",
    "name": "dear dr frau herr madame mme monsieur mr mrs ms name patient prof regards señor señora signed sincerely",
}

# Context words that typically precede a number that is not PII.
NEGATIVE_CUES = "build chapter doi invoice isbn issn model order ref release section serial sku tracking version"


def build_word_regex(entries: str) -> str:
    """Return a case-insensitive regex that matches any of the entries as a whole word."""
    return rf"(?<!\p{{L}})(?iu:{'|'.join(entries.split())})(?!\p{{L}})"
