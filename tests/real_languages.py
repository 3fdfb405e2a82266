"""Sample paragraphs (notices, news, recipes and stories) for languages that share a script.

All samples are synthetic and were written independently of the detector's word lists.
"""

PARAGRAPHS = {
    "af": (
        "Ons gebruik koekies om jou ervaring op ons webwerf te verbeter en om verkeer te ontleed. "
        "Deur voort te gaan, stem jy in tot die gebruik daarvan. Jy kan jou voorkeure enige tyd in "
        "die instellings verander.",
        "Die stadsraad het gister besluit om die ou brug oor die rivier te sluit, omdat ingenieurs "
        "krake gevind het. Herstelwerk sal sowat ses maande duur, en bestuurders word gevra om "
        "intussen ander roetes te kies.",
    ),
    "ar": (
        "نستخدم ملفات تعريف الارتباط لتحسين تجربتك على موقعنا ولتحليل حركة الزوار. من خلال متابعة "
        "التصفح فإنك توافق على استخدامها. يمكنك تغيير تفضيلاتك في أي وقت من صفحة الإعدادات أو "
        "التواصل مع فريق الدعم لدينا.",
        "قرر مجلس المدينة أمس إغلاق الجسر القديم فوق النهر بعد أن عثر المهندسون على تشققات في "
        "أعمدته. ومن المتوقع أن تستمر أعمال الإصلاح نحو ستة أشهر، وقد طلبت الشرطة من السائقين "
        "اختيار طرق أخرى خلال هذه الفترة.",
    ),
    "be": (
        "Мы выкарыстоўваем файлы кукі, каб палепшыць працу нашага сайта і аналізаваць наведванні. "
        "Працягваючы прагляд, вы згаджаецеся з іх выкарыстаннем. Змяніць свой выбар можна ў любы "
        "час у наладах браўзера.",
        "Гарадскі савет учора вырашыў закрыць стары мост праз раку, бо інжынеры знайшлі расколіны "
        "ў яго апорах. Рамонт будзе доўжыцца каля шасці месяцаў, а кіроўцаў просяць на гэты час "
        "выбіраць іншыя маршруты.",
    ),
    "bg": (
        "Използваме бисквитки, за да подобрим работата на нашия сайт и да анализираме посещенията. "
        "Ако продължите да разглеждате, вие се съгласявате с тяхната употреба. Можете да промените "
        "избора си по всяко време.",
        "Общинският съвет реши вчера да затвори стария мост над реката, тъй като инженерите "
        "откриха пукнатини в опорите му. Ремонтът ще продължи около шест месеца, а шофьорите са "
        "помолени да избират други маршрути.",
    ),
    "ca": (
        "Fem servir galetes per millorar la teva experiència al nostre lloc web i per analitzar el "
        "trànsit. Si continues navegant, n'acceptes l'ús. Pots canviar les teves preferències en "
        "qualsevol moment des de la configuració.",
        "L'ajuntament va decidir ahir tancar el pont vell sobre el riu, perquè els enginyers hi "
        "van trobar esquerdes. Les obres duraran uns sis mesos i es demana als conductors que "
        "mentrestant triïn altres camins.",
    ),
    "cs": (
        "Používáme soubory cookie, abychom zlepšili fungování našich stránek a mohli analyzovat "
        "návštěvnost. Dalším procházením souhlasíte s jejich použitím. Své volby můžete kdykoli "
        "změnit v nastavení prohlížeče.",
        "Městská rada včera rozhodla o uzavření starého mostu přes řeku, protože inženýři našli "
        "trhliny v jeho pilířích. Oprava potrvá přibližně šest měsíců a řidiči mají do té doby "
        "volit jiné trasy přes město.",
    ),
    "cy": (
        "Rydym yn defnyddio cwcis i wella eich profiad ar ein gwefan ac i ddadansoddi traffig. "
        "Drwy barhau i bori, rydych yn cytuno i ni eu defnyddio. Gallwch newid eich dewisiadau ar "
        "unrhyw adeg yn y gosodiadau.",
        "Penderfynodd cyngor y ddinas ddoe gau'r hen bont dros yr afon, ar ôl i beirianwyr ddod o "
        "hyd i graciau ynddi. Bydd y gwaith atgyweirio yn para tua chwe mis, a gofynnir i yrwyr "
        "ddewis ffyrdd eraill tan hynny.",
    ),
    "da": (
        "Vi bruger cookies til at forbedre din oplevelse på vores hjemmeside og til at analysere "
        "trafikken. Ved at fortsætte accepterer du brugen af dem. Du kan til enhver tid ændre dine "
        "valg under indstillingerne.",
        "Byrådet besluttede i går at lukke den gamle bro over åen, efter at ingeniører havde "
        "fundet revner i flere af pillerne. Reparationen vil tage omkring seks måneder, og "
        "bilisterne bliver bedt om at vælge andre veje.",
    ),
    "de": (
        "Wir verwenden Cookies, um Inhalte zu personalisieren sowie Zugriffe auf unsere Website zu "
        "analysieren. Weitere Informationen finden Sie in unserer Datenschutzerklärung. Ihre "
        "Einwilligung können Sie jederzeit in den Einstellungen widerrufen.",
        "Der Stadtrat hat gestern beschlossen, die alte Brücke über den Fluss zu sperren, nachdem "
        "Ingenieure Risse gefunden hatten. Die Reparatur soll etwa sechs Monate dauern; Autofahrer "
        "werden gebeten, andere Wege zu wählen.",
        "Zwiebeln fein hacken, in etwas Butter glasig dünsten, dann Reis zugeben. Mit Brühe "
        "ablöschen, bei schwacher Hitze zwanzig Minuten köcheln lassen, dabei immer wieder "
        "umrühren. Zum Schluss geriebenen Käse unterheben.",
    ),
    "en": (
        "We use cookies to improve your experience on our website and to analyse traffic. By "
        "continuing to browse, you agree to their use. You can change your preferences at any time "
        "in the settings of your browser.",
        "The city council decided yesterday to close the old bridge over the river after engineers "
        "found cracks in its pillars. Repairs will take about six months, and drivers are asked to "
        "choose other routes meanwhile.",
        "She bought a new car for a friend at a fair price. A week later a neighbour borrowed it "
        "for a trip to a lake, hit a post in a car park, left a polite note under a wiper, then "
        "sent a cake as a kind of apology.",
    ),
    "es": (
        "Utilizamos cookies para mejorar tu experiencia en nuestro sitio web y para analizar el "
        "tráfico. Si continúas navegando, aceptas su uso. Puedes cambiar tus preferencias en "
        "cualquier momento desde la configuración.",
        "El ayuntamiento decidió ayer cerrar el viejo puente sobre el río después de que los "
        "ingenieros encontraran grietas. Las obras durarán unos seis meses y se pide a los "
        "conductores que mientras tanto elijan otras rutas.",
        "Pica la cebolla muy fina y sofríela con un poco de mantequilla. Añade el arroz, cubre con "
        "caldo caliente y deja cocer a fuego lento durante veinte minutos sin dejar de remover. Al "
        "final incorpora el queso rallado.",
    ),
    "et": (
        "Kasutame küpsiseid, et parandada teie kogemust meie veebilehel ja analüüsida külastusi. "
        "Sirvimist jätkates nõustute nende kasutamisega. Oma eelistusi saate igal ajal muuta "
        "veebilehitseja seadete kaudu.",
        "Linnavolikogu otsustas eile sulgeda vana silla üle jõe, sest insenerid leidsid selle "
        "sammastest pragusid. Remont kestab umbes kuus kuud ning autojuhtidel palutakse seni "
        "valida kesklinna sõitmiseks teisi teid.",
    ),
    "eu": (
        "Cookieak erabiltzen ditugu gure webgunean duzun esperientzia hobetzeko eta trafikoa "
        "aztertzeko. Nabigatzen jarraituz gero, haien erabilera onartzen duzu. Zure hobespenak "
        "edozein unetan alda ditzakezu ezarpenetan.",
        "Udalak atzo erabaki zuen ibaiaren gaineko zubi zaharra ixtea, ingeniariek pitzadurak "
        "aurkitu ondoren. Konponketa lanek sei hilabete inguru iraungo dute, eta bitartean beste "
        "bide batzuk hartzeko eskatu zaie gidariei.",
    ),
    "fa": (
        "ما از کوکی‌ها برای بهبود تجربه شما در وبگاه خود و تحلیل بازدیدها استفاده می‌کنیم. با "
        "ادامه مرور، شما با استفاده از آنها موافقت می‌کنید. می‌توانید انتخاب‌های خود را هر زمان که "
        "بخواهید در بخش تنظیمات تغییر دهید.",
        "شورای شهر دیروز تصمیم گرفت پل قدیمی روی رودخانه را ببندد، زیرا مهندسان در پایه‌های آن ترک "
        "پیدا کرده بودند. تعمیرات حدود شش ماه طول خواهد کشید و از رانندگان خواسته شده است در این "
        "مدت مسیرهای دیگری را انتخاب کنند.",
    ),
    "fi": (
        "Käytämme evästeitä parantaaksemme käyttökokemustasi sivustollamme ja analysoidaksemme "
        "liikennettä. Jos jatkat selaamista, hyväksyt niiden käytön. Voit muuttaa valintojasi "
        "milloin tahansa selaimen asetuksista.",
        "Kaupunginvaltuusto päätti eilen sulkea joen ylittävän vanhan sillan, koska insinöörit "
        "olivat löytäneet siitä halkeamia. Korjaus kestää noin kuusi kuukautta, ja autoilijoita "
        "pyydetään valitsemaan muita reittejä.",
    ),
    "fr": (
        "Nous utilisons des cookies pour améliorer votre expérience sur notre site et pour "
        "analyser le trafic. En poursuivant votre navigation, vous acceptez leur utilisation. Vous "
        "pouvez modifier vos choix à tout moment.",
        "Le conseil municipal a décidé hier de fermer le vieux pont sur la rivière, car des "
        "ingénieurs y ont trouvé des fissures. Les travaux dureront environ six mois et les "
        "automobilistes sont priés de choisir un autre trajet.",
        "Hachez finement un oignon, puis faites-le revenir dans un peu de beurre. Ajoutez le riz, "
        "mouillez avec du bouillon chaud, laissez mijoter vingt minutes sans cesser de remuer. Il "
        "ne reste qu'à ajouter le fromage.",
    ),
    "hi": (
        "हम अपनी वेबसाइट पर आपके अनुभव को बेहतर बनाने और यातायात का विश्लेषण करने के लिए कुकीज़ का "
        "उपयोग करते हैं। आगे बढ़ने पर आप इनके उपयोग से सहमत होते हैं। आप अपनी पसंद को किसी भी समय "
        "ब्राउज़र की सेटिंग में जाकर बदल सकते हैं।",
        "नगर परिषद ने कल नदी पर बने पुराने पुल को बंद करने का फैसला किया, क्योंकि इंजीनियरों को "
        "उसके खंभों में दरारें मिली थीं। मरम्मत में लगभग छह महीने लगेंगे और तब तक वाहन चालकों से "
        "दूसरे रास्ते चुनने का अनुरोध किया गया है।",
    ),
    "hr": (
        "Koristimo kolačiće kako bismo poboljšali vaše iskustvo na našim stranicama i analizirali "
        "posjećenost. Nastavkom pregledavanja pristajete na njihovu uporabu. Svoj odabir možete "
        "promijeniti u bilo kojem trenutku.",
        "Gradsko vijeće jučer je odlučilo zatvoriti stari most preko rijeke jer su inženjeri "
        "pronašli pukotine u njegovim stupovima. Popravak će trajati oko šest mjeseci, a vozači se "
        "mole da dotad biraju druge pravce.",
    ),
    "hu": (
        "Sütiket használunk, hogy javítsuk a weboldalunk működését és elemezzük a forgalmat. A "
        "böngészés folytatásával elfogadja ezek használatát. A döntését bármikor megváltoztathatja "
        "a böngésző beállításai között.",
        "A városi tanács tegnap úgy döntött, hogy lezárja a folyó feletti régi hidat, mivel a "
        "mérnökök repedéseket találtak rajta. A javítás nagyjából hat hónapig tart, az autósokat "
        "pedig más útvonalak választására kérik.",
    ),
    "id": (
        "Kami menggunakan kuki untuk meningkatkan pengalaman Anda di situs kami dan menganalisis "
        "lalu lintas. Dengan terus menjelajah, Anda menyetujui penggunaannya. Anda dapat mengubah "
        "pilihan kapan saja di pengaturan.",
        "Dewan kota kemarin memutuskan menutup jembatan tua di atas sungai setelah para insinyur "
        "menemukan retakan pada tiangnya. Perbaikan akan memakan waktu sekitar enam bulan, dan "
        "pengemudi diminta memilih jalur lain.",
    ),
    "is": (
        "Við notum vafrakökur til að bæta upplifun þína á vefnum okkar og til að greina umferð. "
        "Með því að halda áfram samþykkir þú notkun þeirra. Þú getur breytt vali þínu hvenær sem "
        "er í stillingum vafrans þíns.",
        "Bæjarstjórnin ákvað í gær að loka gömlu brúnni yfir ána eftir að verkfræðingar fundu "
        "sprungur í stöplum hennar. Viðgerðin mun taka um sex mánuði og ökumenn eru beðnir um að "
        "velja aðrar leiðir á meðan.",
    ),
    "it": (
        "Utilizziamo i cookie per migliorare la tua esperienza sul nostro sito e per analizzare il "
        "traffico. Continuando a navigare ne accetti l'uso. Puoi modificare le tue preferenze in "
        "qualsiasi momento nelle impostazioni.",
        "Il consiglio comunale ha deciso ieri di chiudere il vecchio ponte sul fiume, dopo che gli "
        "ingegneri vi hanno trovato delle crepe. I lavori dureranno circa sei mesi e gli "
        "automobilisti dovranno scegliere altre strade.",
        "In estate andiamo spesso in montagna in treno, anche se in agosto si trova poco posto. Si "
        "parte presto, si cammina fino al lago, si mangia qualcosa in un rifugio; la sera torniamo "
        "in paese stanchi ma contenti.",
    ),
    "ja": (
        "当サイトでは、利便性の向上とアクセス解析のためにクッキーを使用しています。閲覧を続けると、"
        "その使用に同意したものとみなされます。設定はいつでも変更できます。",
        "市議会は昨日、橋脚にひびが見つかったため、川に架かる古い橋を閉鎖することを決めた。"
        "修理には約六か月かかる見込みで、運転者には別の道を選ぶよう呼びかけている。",
    ),
    "kk": (
        "Біз сайтымыздың жұмысын жақсарту және келушілер санын талдау үшін куки файлдарын "
        "қолданамыз. Қарауды жалғастыру арқылы сіз оларды пайдалануға келісесіз. Таңдауыңызды кез "
        "келген уақытта баптаулардан өзгерте аласыз.",
        "Қалалық кеңес кеше өзен үстіндегі ескі көпірді жабу туралы шешім қабылдады, өйткені "
        "инженерлер оның тіректерінен жарықтар тапқан. Жөндеу шамамен алты айға созылады, ал "
        "жүргізушілерден басқа жолдарды таңдау сұралады.",
    ),
    "lt": (
        "Naudojame slapukus, kad pagerintume jūsų patirtį mūsų svetainėje ir galėtume analizuoti "
        "lankomumą. Toliau naršydami sutinkate su jų naudojimu. Savo pasirinkimą galite bet kada "
        "pakeisti naršyklės nustatymuose.",
        "Miesto taryba vakar nusprendė uždaryti senąjį tiltą per upę, nes inžinieriai jo atramose "
        "rado įtrūkimų. Remontas truks maždaug šešis mėnesius, o vairuotojų prašoma iki tol "
        "rinktis kitus kelius į centrą.",
    ),
    "lv": (
        "Mēs izmantojam sīkdatnes, lai uzlabotu jūsu pieredzi mūsu vietnē un analizētu "
        "apmeklējumu. Turpinot pārlūkošanu, jūs piekrītat to izmantošanai. Savu izvēli varat "
        "jebkurā laikā mainīt pārlūka iestatījumos.",
        "Pilsētas dome vakar nolēma slēgt veco tiltu pār upi, jo inženieri tā balstos atrada "
        "plaisas. Remonts ilgs aptuveni sešus mēnešus, un autovadītāji tiek lūgti līdz tam laikam "
        "izvēlēties citus ceļus uz centru.",
    ),
    "mk": (
        "Користиме колачиња за да го подобриме вашето искуство на нашата страница и да ги "
        "анализираме посетите. Ако продолжите со прелистување, се согласувате со нивната употреба. "
        "Изборот можете да го смените во секое време.",
        "Градскиот совет вчера одлучи да го затвори стариот мост над реката, откако инженерите "
        "пронајдоа пукнатини во столбовите. Поправката ќе трае околу шест месеци, а возачите се "
        "замолени да избираат други патишта.",
    ),
    "mn": (
        "Бид цахим хуудасныхаа ажиллагааг сайжруулах болон хандалтыг шинжлэхийн тулд күүки "
        "ашигладаг. Үргэлжлүүлэн үзсэнээр та тэдгээрийг ашиглахыг зөвшөөрч байна. Та сонголтоо "
        "хүссэн үедээ тохиргооноос өөрчилж болно.",
        "Инженерүүд тулгуураас нь цууралт илрүүлсэн тул хотын зөвлөл өчигдөр голын хуучин гүүрийг "
        "хаахаар шийдвэрлэжээ. Засвар зургаан сар орчим үргэлжлэх бөгөөд энэ хугацаанд өөр замаар "
        "зорчихыг жолооч нараас хүсэж байна.",
    ),
    "mr": (
        "आमच्या संकेतस्थळावरील तुमचा अनुभव सुधारण्यासाठी आणि भेटींचे विश्लेषण करण्यासाठी आम्ही "
        "कुकीज वापरतो. पुढे पाहत राहिल्यास तुम्ही त्यांच्या वापराला संमती देता. तुमची निवड तुम्ही "
        "कोणत्याही वेळी सेटिंगमध्ये बदलू शकता.",
        "अभियंत्यांना खांबांमध्ये तडे आढळल्यामुळे नगर परिषदेने काल नदीवरील जुना पूल बंद करण्याचा "
        "निर्णय घेतला. दुरुस्तीला सुमारे सहा महिने लागणार आहेत आणि तोपर्यंत वाहनचालकांनी दुसरे "
        "मार्ग निवडावेत, असे आवाहन करण्यात आले आहे.",
    ),
    "ne": (
        "हाम्रो वेबसाइटमा तपाईंको अनुभव सुधार गर्न र भ्रमणको विश्लेषण गर्न हामी कुकीहरू प्रयोग "
        "गर्छौं। हेर्न जारी राखेमा तपाईं तिनको प्रयोगमा सहमत हुनुहुन्छ। तपाईं आफ्नो रोजाइ जुनसुकै "
        "बेला पनि सेटिङमा गएर परिवर्तन गर्न सक्नुहुन्छ।",
        "इन्जिनियरहरूले खम्बामा चिरा भेटेपछि नगर परिषद्ले हिजो नदीमाथिको पुरानो पुल बन्द गर्ने "
        "निर्णय गरेको छ। मर्मतका लागि करिब छ महिना लाग्नेछ र त्यतिन्जेल सवारी चालकहरूलाई अर्को "
        "बाटो रोज्न प्रहरीले अनुरोध गरेको छ।",
    ),
    "nl": (
        "Wij gebruiken cookies om uw ervaring op onze website te verbeteren en om het verkeer te "
        "analyseren. Door verder te surfen gaat u akkoord met het gebruik ervan. U kunt uw "
        "voorkeuren op elk moment aanpassen.",
        "De gemeenteraad heeft gisteren besloten de oude brug over de rivier te sluiten, nadat "
        "ingenieurs scheuren hadden gevonden. Het herstel duurt ongeveer zes maanden en "
        "automobilisten wordt gevraagd een andere route te kiezen.",
    ),
    "no": (
        "Vi bruker informasjonskapsler for å forbedre opplevelsen din på nettstedet vårt og for å "
        "analysere trafikken. Ved å fortsette godtar du bruken av dem. Du kan når som helst endre "
        "valgene dine i innstillingene.",
        "Bystyret vedtok i går å stenge den gamle brua over elva, etter at ingeniører hadde funnet "
        "sprekker i flere av pilarene. Reparasjonen vil ta omtrent seks måneder, og bilistene blir "
        "bedt om å velge andre veier.",
    ),
    "pl": (
        "Używamy plików cookie, aby poprawić działanie naszej strony i analizować ruch. "
        "Kontynuując przeglądanie, zgadzasz się na ich użycie. Swoje ustawienia możesz w każdej "
        "chwili zmienić w opcjach przeglądarki.",
        "Rada miasta postanowiła wczoraj zamknąć stary most na rzece, ponieważ inżynierowie "
        "znaleźli pęknięcia w jego filarach. Remont potrwa około sześciu miesięcy, a kierowcy są "
        "proszeni o wybieranie innych tras.",
    ),
    "pt": (
        "Utilizamos cookies para melhorar a sua experiência no nosso site e para analisar o "
        "tráfego. Ao continuar a navegar, você concorda com o seu uso. Pode alterar as suas "
        "preferências a qualquer momento nas definições.",
        "A câmara municipal decidiu ontem fechar a velha ponte sobre o rio, depois de os "
        "engenheiros terem encontrado fendas nos pilares. As obras vão durar cerca de seis meses e "
        "os motoristas devem escolher outros caminhos.",
        "Pique a cebola bem fina e refogue-a em um pouco de manteiga. Junte o arroz, cubra com "
        "caldo quente e deixe cozinhar em fogo baixo por vinte minutos, sem parar de mexer. No "
        "final, acrescente o queijo ralado.",
    ),
    "ro": (
        "Folosim module cookie pentru a îmbunătăți experiența dumneavoastră pe site-ul nostru și "
        "pentru a analiza traficul. Continuând navigarea, sunteți de acord cu utilizarea lor. Vă "
        "puteți schimba oricând opțiunile.",
        "Consiliul local a hotărât ieri să închidă vechiul pod de peste râu, după ce inginerii au "
        "găsit fisuri în pilonii lui. Reparațiile vor dura aproximativ șase luni, iar șoferii sunt "
        "rugați să aleagă alte trasee.",
    ),
    "ru": (
        "Мы используем файлы куки, чтобы улучшить работу нашего сайта и анализировать "
        "посещаемость. Продолжая просмотр, вы соглашаетесь с их использованием. Изменить свой "
        "выбор можно в любое время в настройках браузера.",
        "Городской совет вчера решил закрыть старый мост через реку, так как инженеры нашли "
        "трещины в его опорах. Ремонт продлится около шести месяцев, а водителей просят на это "
        "время выбирать другие маршруты движения.",
        "Лук мелко нарежьте и обжарьте на сливочном масле до прозрачности. Добавьте рис, залейте "
        "горячим бульоном и варите на слабом огне двадцать минут, постоянно помешивая. В конце "
        "снимите с огня и посыпьте тёртым сыром.",
    ),
    "sk": (
        "Používame súbory cookie, aby sme zlepšili fungovanie našich stránok a mohli analyzovať "
        "návštevnosť. Ďalším prehliadaním súhlasíte s ich použitím. Svoje voľby môžete kedykoľvek "
        "zmeniť v nastaveniach prehliadača.",
        "Mestská rada včera rozhodla o uzavretí starého mosta cez rieku, pretože inžinieri našli "
        "trhliny v jeho pilieroch. Oprava potrvá približne šesť mesiacov a vodiči si majú dovtedy "
        "vyberať iné trasy cez mesto.",
    ),
    "sl": (
        "Piškotke uporabljamo, da izboljšamo vašo izkušnjo na naši spletni strani in analiziramo "
        "obisk. Z nadaljnjim brskanjem se strinjate z njihovo uporabo. Svojo izbiro lahko kadar "
        "koli spremenite v nastavitvah.",
        "Mestni svet je včeraj sklenil zapreti stari most čez reko, ker so inženirji v njegovih "
        "stebrih našli razpoke. Popravilo bo trajalo približno šest mesecev, voznike pa prosijo, "
        "naj do takrat izberejo druge poti.",
    ),
    "sq": (
        "Ne përdorim skedarë të vegjël për të përmirësuar përvojën tuaj në faqen tonë dhe për të "
        "analizuar trafikun. Duke vazhduar shfletimin, ju pranoni përdorimin e tyre. Zgjedhjet "
        "mund t'i ndryshoni në çdo kohë.",
        "Këshilli bashkiak vendosi dje të mbyllë urën e vjetër mbi lumë, pasi inxhinierët gjetën "
        "çarje në këmbët e saj. Riparimi do të zgjasë rreth gjashtë muaj dhe shoferëve u kërkohet "
        "të zgjedhin rrugë të tjera.",
    ),
    "sr": (
        "Користимо колачиће како бисмо побољшали ваше искуство на нашем сајту и анализирали "
        "посете. Наставком прегледања пристајете на њихову употребу. Свој избор можете променити у "
        "било ком тренутку у подешавањима.",
        "Градско веће је јуче одлучило да затвори стари мост преко реке јер су инжењери пронашли "
        "пукотине у његовим стубовима. Поправка ће трајати око шест месеци, а возачи се моле да до "
        "тада бирају друге правце.",
    ),
    "sv": (
        "Vi använder kakor för att förbättra din upplevelse på vår webbplats och för att analysera "
        "trafiken. Genom att fortsätta surfa godkänner du att de används. Du kan när som helst "
        "ändra dina val i inställningarna.",
        "Kommunfullmäktige beslutade i går att stänga den gamla bron över älven, sedan ingenjörer "
        "hade hittat sprickor i pelarna. Reparationen tar ungefär sex månader, och bilisterna "
        "uppmanas att välja andra vägar.",
    ),
    "sw": (
        "Tunatumia vidakuzi ili kuboresha matumizi yako kwenye tovuti yetu na kuchambua idadi ya "
        "wageni. Kwa kuendelea kuvinjari, unakubali matumizi yake. Unaweza kubadilisha chaguo lako "
        "wakati wowote katika mipangilio.",
        "Baraza la jiji liliamua jana kufunga daraja la zamani juu ya mto baada ya wahandisi "
        "kugundua nyufa katika nguzo zake. Ukarabati utachukua takriban miezi sita, na madereva "
        "wameombwa kutumia njia nyingine.",
    ),
    "tl": (
        "Gumagamit kami ng cookies upang mapabuti ang iyong karanasan sa aming website at upang "
        "suriin ang trapiko. Sa pagpapatuloy, sumasang-ayon ka sa paggamit ng mga ito. Maaari "
        "mong baguhin ang iyong pasya anumang oras.",
        "Nagpasya kahapon ang konseho ng lungsod na isara ang lumang tulay sa ilog matapos "
        "makakita ng mga bitak ang mga inhinyero. Aabot nang anim na buwan ang pagkukumpuni, at "
        "pinakikiusapan ang mga tsuper na dumaan sa iba.",
    ),
    "tr": (
        "Sitemizdeki deneyiminizi iyileştirmek ve trafiği incelemek için çerezler kullanıyoruz. "
        "Gezinmeye devam ederek bunların kullanımını kabul etmiş olursunuz. Tercihlerinizi "
        "istediğiniz zaman ayarlardan değiştirebilirsiniz.",
        "Belediye meclisi, mühendislerin ayaklarında çatlaklar bulmasından sonra nehir üzerindeki "
        "eski köprüyü kapatmaya dün karar verdi. Onarım yaklaşık altı ay sürecek ve sürücülerden "
        "bu sürede başka yolları seçmeleri isteniyor.",
    ),
    "uk": (
        "Ми використовуємо файли кукі, щоб покращити роботу нашого сайту та аналізувати "
        "відвідуваність. Продовжуючи перегляд, ви погоджуєтеся з їх використанням. Змінити свій "
        "вибір можна будь-коли в налаштуваннях.",
        "Міська рада вчора вирішила закрити старий міст через річку, оскільки інженери знайшли "
        "тріщини в його опорах. Ремонт триватиме близько шести місяців, а водіїв просять на цей "
        "час обирати інші маршрути руху.",
        "Цибулю дрібно наріжте і обсмажте на вершковому маслі до прозорості. Додайте рис, залийте "
        "гарячим бульйоном і варіть на слабкому вогні двадцять хвилин, постійно помішуючи. "
        "Наприкінці посипте тертим сиром.",
    ),
    "ur": (
        "ہم اپنی ویب سائٹ پر آپ کے تجربے کو بہتر بنانے اور آمد و رفت کا تجزیہ کرنے کے لیے کوکیز "
        "استعمال کرتے ہیں۔ آگے بڑھنے پر آپ ان کے استعمال سے اتفاق کرتے ہیں۔ آپ اپنی پسند کسی بھی "
        "وقت ترتیبات میں جا کر بدل سکتے ہیں۔",
        "شہری کونسل نے کل دریا پر بنے پرانے پل کو بند کرنے کا فیصلہ کیا کیونکہ انجینئروں کو اس کے "
        "ستونوں میں دراڑیں ملی تھیں۔ مرمت میں تقریباً چھ ماہ لگیں گے اور تب تک ڈرائیوروں سے دوسرے "
        "راستے اختیار کرنے کو کہا گیا ہے۔",
    ),
    "vi": (
        "Chúng tôi sử dụng cookie để cải thiện trải nghiệm của bạn trên trang web và để phân tích "
        "lượng truy cập. Khi tiếp tục xem, bạn đồng ý với việc sử dụng này. Bạn có thể thay đổi "
        "lựa chọn bất cứ lúc nào trong phần cài đặt.",
        "Hôm qua hội đồng thành phố đã quyết định đóng cây cầu cũ bắc qua sông sau khi các kỹ sư "
        "phát hiện vết nứt ở trụ cầu. Việc sửa chữa sẽ kéo dài khoảng sáu tháng và người lái xe "
        "được đề nghị chọn tuyến đường khác.",
    ),
    "zh": (
        "我们使用小型文本文件来改善您在本网站的体验并分析访问情况。继续浏览即表示您同意这种做法。"
        "您可以随时在浏览器的设置中更改自己的选择。",
        "由於工程師在橋墩上發現了裂縫，市議會昨天決定封閉河上的這座舊橋。"
        "維修大約需要六個月，他們呼籲駕駛人在這段時間改走其他道路。",
    ),
}
