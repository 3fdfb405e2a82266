from pagesieve.operators import language
from pagesieve.operators.builtin_detector import BuiltinDetector
from pagesieve.operators.language import ProfileDetector
from pagesieve.sources.tables import PAGE_SCHEMA, SCHEMAS
from tests import odd_tables
from tests.helpers import to_multiset, frame, get_physical_plan
from tests.real_languages import PARAGRAPHS

# Everyday sentences written for these tests, keyed by language code.
SENTENCES = {
    "af": "Die kinders speel in die tuin en hulle wil nie vir aandete inkom nie.",
    "ar": "ذهب الأطفال إلى المدرسة في الصباح ثم عادوا إلى البيت.",
    "be": "Дзеці гуляюць у садзе і не хочуць ісці ў дом, бо гэта сумна.",
    "bg": "Децата играят в градината и не искат да се приберат вкъщи.",
    "bn": "শিশুরা বাগানে খেলছে এবং ঘরে আসতে চায় না।",
    "ca": "Els nens juguen al jardí amb el gos i no volen entrar a sopar.",
    "cs": "Děti si hrají na zahradě a nechtějí se vrátit domů na večeři.",
    "cy": "Mae'r plant yn chwarae yn yr ardd gyda'r ci.",
    "da": "Børnene leger i haven og har ikke lyst til at komme ind på grund af solen.",
    "de": "Die Kinder spielen im Garten und möchten nicht zum Abendessen kommen.",
    "el": "Τα παιδιά παίζουν στον κήπο και δεν θέλουν να μπουν μέσα.",
    "en": "The children are playing in the garden and do not want to come inside.",
    "es": "Los niños juegan en el jardín y no quieren entrar a cenar.",
    "et": "Lapsed mängivad õues ja ei taha tuppa tulla, kui õhtusöök on valmis.",
    "eu": "Haurrak lorategian jolasten ari dira eta ez dute etxera sartu nahi.",
    "fa": "بچه‌ها در باغ بازی می‌کنند و نمی‌خواهند به خانه برگردند.",
    "fi": "Lapset ovat puutarhassa ja leikkivät eivätkä halua tulla sisälle.",
    "fr": "Les enfants jouent dans le jardin et ne veulent pas rentrer à la maison.",
    "he": "הילדים משחקים בגינה ולא רוצים להיכנס הביתה.",
    "hi": "बच्चे बगीचे में खेल रहे हैं और घर के अंदर नहीं आना चाहते।",
    "hr": "Djeca se igraju u vrtu i ne žele ući u kuću na večeru.",
    "hu": "A gyerekek a kertben játszanak, és nem akarnak bejönni az eső elől.",
    "id": "Anak-anak bermain di kebun dengan anjing dan tidak mau masuk untuk makan.",
    "is": "Börnin eru að leika sér í garðinum og þau vilja ekki koma inn.",
    "it": "I bambini giocano con il cane e non vogliono rientrare per la cena.",
    "ja": "子供たちは庭で遊んでいて、家の中に入りたがりません。",
    "ka": "ბავშვები ბაღში თამაშობენ და სახლში შემოსვლა არ უნდათ.",
    "ko": "아이들이 정원에서 놀고 있고 집에 들어오고 싶어하지 않습니다.",
    "lt": "Vaikai žaidžia sode su šunimi ir nenori eiti į vidų.",
    "lv": "Bērni spēlējas dārzā ar suni un negrib nākt iekšā.",
    "nl": "De kinderen spelen in de tuin en willen niet binnenkomen voor het eten.",
    "no": "Barna leker i hagen og har ikke lyst til å komme inn på grunn av sola.",
    "pl": "Dzieci bawią się w ogrodzie i nie chcą wracać do domu.",
    "pt": "As crianças brincam no jardim e não querem entrar para o jantar.",
    "ro": "Copiii se joacă în grădină și nu vor să intre în casă.",
    "ru": "Дети играют в саду и не хотят идти домой, потому что ещё светло.",
    "sk": "Deti sa hrajú v záhrade a nechcú ísť domov, pretože je veľmi teplo.",
    "sl": "Otroci se igrajo na vrtu in nočejo v hišo, ker so veseli.",
    "sq": "Fëmijët po luajnë në kopsht dhe nuk duan të hyjnë brenda.",
    "sr": "Деца се играју у башти и неће да уђу у кућу.",
    "sv": "Barnen leker i trädgården och vägrar att komma in.",
    "sw": "Watoto wanacheza katika bustani na hawataki kuingia ndani ya nyumba.",
    "ta": "குழந்தைகள் தோட்டத்தில் விளையாடுகிறார்கள்.",
    "th": "เด็กๆ กำลังเล่นอยู่ในสวนและไม่อยากเข้าบ้าน",
    "tl": "Naglalaro ang mga bata sa hardin at ayaw pumasok ng bahay.",
    "tr": "Çocuklar bahçede oynuyor ve yemek için içeri girmek istemiyor.",
    "uk": "Діти граються в саду і не хочуть іти додому, хоча їжа вже готова.",
    "ur": "بچے باغ میں کھیل رہے ہیں اور گھر کے اندر نہیں آنا چاہتے۔",
    "vi": "Bọn trẻ đang chơi trong vườn và không muốn vào nhà ăn tối.",
    "zh": "孩子们在花园里玩，不想回到他们的家里吃晚饭。",
}


def test_builtin_detector_identifies_real_languages(spark):
    undetectable_rows = [(None, text) for text in (None, "", " \n", "12 + 3 😀", "xqz")]
    texts_df = frame(
        spark, [*SENTENCES.items(), *undetectable_rows], "truth string, raw_text string"
    )
    mismatches_df = BuiltinDetector().label(texts_df).filter("NOT truth <=> language")
    assert mismatches_df.collect() == []


def test_builtin_detector_has_high_recall_and_no_false_positives_on_paragraphs(spark):
    rows = [
        (true_language, text)
        for true_language, texts in PARAGRAPHS.items()
        for text in texts
    ]
    rows.append(("en", "She bought a new car for a friend at a fair price."))
    texts_df = frame(spark, rows, "truth string, raw_text string").coalesce(1)
    labelled_df = BuiltinDetector().label(texts_df)
    assert not any(
        operator in get_physical_plan(labelled_df)
        for operator in ("Python", "Exchange")
    )
    mismatches = labelled_df.filter("NOT truth <=> language").collect()
    assert len(mismatches) <= 0.05 * len(rows) and not any(
        row.language for row in mismatches
    ), mismatches


def test_join_fallback_for_large_profiles_matches_broadcast_scores(
    spark, monkeypatch, no_broadcast
):
    samples_df = frame(spark, odd_tables.SAMPLES, SCHEMAS["lang_samples"])
    pages_df = frame(spark, odd_tables.PAGES, PAGE_SCHEMA)

    def train_and_score():
        detector = ProfileDetector.of(language.train_profiles(samples_df))
        return (
            detector.shipped,
            to_multiset(detector.score(pages_df)),
            to_multiset(language.cross_validate(samples_df)),
        )

    broadcast_profiles, *broadcast_results = train_and_score()
    monkeypatch.setattr(language, "MAX_SHIPPED_TRIGRAMS", 10)
    fallback_broadcast_profiles, *join_results = train_and_score()
    assert broadcast_profiles is not None and fallback_broadcast_profiles is None
    assert join_results == broadcast_results


def test_precision_and_recall(spark):
    pairs = [("de", "de"), ("de", "de"), ("de", "it"), ("de", None), ("el", "de")]
    schema = "language string, predicted string, correct boolean"
    predictions_df = frame(
        spark, [(*pair, pair[0] == pair[1]) for pair in pairs], schema
    )
    assert to_multiset(language.precision_and_recall(predictions_df)) == to_multiset(
        [
            ("de", 4, 3, 2, 2 / 3, 0.5),
            ("it", 0, 1, 0, 0.0, None),
            ("el", 1, 0, 0, None, 0.0),
        ]
    )
