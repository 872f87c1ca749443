"""Word lists for detecting person and street names and generating synthetic replacements."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Ana Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria
        María Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula
        """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas
        Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
        """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("Arabic", "male"): "إبراهيم أحمد خالد محمد محمود يوسف".split(),
}

# Abbreviated and full honorifics in English, German, French and Spanish.
SHORT_TITLES = "Mr Mrs Ms Dr Prof Mme Mlle Sr Sra Srta".split()
FULL_TITLES = "Miss Sir Herr Herrn Frau Monsieur Madame Señor Señora Doña".split()

FEMALE_TITLES = "Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora Doña".split()
MALE_TITLES = "Mr Sir Herr Herrn Monsieur Sr Señor".split()
# Honorifics that precede an Arabic name or follow a Chinese or Japanese name.
ARABIC_TITLES = "السيد السيدة الآنسة الدكتور الدكتورة الأستاذ الأستاذة".split()
HAN_TITLES = "先生 女士 小姐 教授 博士 さん 様".split()
# Common Chinese and Japanese surnames, used to find the start of a name in text without spaces.
HAN_SURNAMES = "王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 马 朱 胡 郭 林 佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村".split()

# Context cues for a person's name: intro phrases and interaction verbs before capitalized words, verbs after them.
NAME_INTRO_PHRASES = (
    "dear, my name is, signed by, written by, "
    "ich heiße, mein Name ist, je m'appelle, écrit par, me llamo, escrito por"
).split(", ")
INTERACTION_VERBS = "asked called emailed married met phoned thanked told".split()
PERSON_VERBS = INTERACTION_VERBS + (
    "died, replied, said, says, signed, was born, wrote, sagte, schrieb, a dit, a écrit, dijo, escribió"
).split(", ")
# Articles and prepositions of place, which indicate that the following words do not name a person.
NON_PERSON_CUES = "the an in at near das im le la les dans el los en".split()
# Words that often start a sentence immediately before a name.
SENTENCE_OPENERS = """
    After And As At Before But Dear If In Later So The Then This Today When While Yesterday
    Als Das Der Die Ein Eine Le La Les Un Une El Los Las Una
    """.split()

# Places and institutions often named after people. These words are excluded when they follow a full name.
PLACE_WORDS = "Airport Avenue Bridge Foundation Hospital Library Museum Road School Square Street University".split()

# Street types: after the name in English, compounded with it in German, before it in French and Spanish.
STREET_WORDS = {
    "English": "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Terrace".split(),
    "German": "straße strasse weg gasse platz allee".split(),
    "French": "rue avenue boulevard impasse chemin quai".split(),
    "Spanish": "Calle Avenida Paseo Plaza".split(),
}
# Particles between the street type and the street name.
STREET_PARTICLES = "de del des du la las los".split()

# Name suffixes that indicate gender, in Latin, Cyrillic and Greek script.
GENDER_ENDINGS = "ová ova ov eva ev ska ski dóttir son a o ова ов ева ев ина ин ская ский ος ης ου".split()

# Synthetic name parts per script: a vowel and a consonant, and suffixes for female, male and neutral given names.
SYLLABLES = {"Latin": "ab", "Cyrillic": "аб", "Greek": "αβ"}
GIVEN_NAME_ENDINGS = {
    "Latin": ("a ia ina ella ette", "o io us ert ander", "en is ey"),
    "Cyrillic": ("ина ия ана", "ий ан имир", "и е"),
    "Greek": ("ία ίνα ούλα", "ος ης ίων", "ι ις"),
}

# Replacement characters for each character class. The first matching class is used.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمنه",
    r"\p{IsHebrew}": "בגדהזחטלמנסעקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周明华文国平林山川",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "김이박최정강조윤민서준지현우영수",
    r"\p{L}": "bcdfghklmnprstvz",
}
