"""Name normalization rules for Vietnam's national map and 2019 census."""

from geocensus.rules import NameRules

# Lowercase administrative title prefixes, from province level down, paired with their canonical titles.
TITLES = [
    ("tp.", "Thành Phố"),
    ("thành phố", "ThànhPhố"),
    ("thànhphố", "ThànhPhố"),
    ("t.", "Tỉnh"),
    ("tỉnh", "Tỉnh"),
    ("q.", "Quận"),
    ("quận", "Quận"),
    ("tx.", "ThịXã"),
    ("thị xã", "ThịXã"),
    ("thịxã", "ThịXã"),
    ("h.", "Huyện"),
    ("huyện", "Huyện"),
    ("đảo", "Huyện"),
    ("p.", "Phường"),
    ("phường", "Phường"),
    ("tt.", "ThịTrấn"),
    ("thị trấn", "ThịTrấn"),
    ("thịtrấn", "ThịTrấn"),
    ("x.", "Xã"),
    ("xã", "Xã"),
    ("trungtâmhuấnluyện", "TTHL"),
]

# The same titles as they appear in the city survey, without diacritics.
SURVEY_TITLES = [
    "thanhpho",
    "tinh",
    "quan",
    "thixa",
    "huyen",
    "phuong",
    "thitran",
    "xa",
    "trungtamhuanluyen",
    "dao",
]

# Outdated or variant spellings in the map and the census, paired with their canonical spellings.
CORRECTIONS = {
    "district_name": [
        ("QuiNhơn", "QuyNhơn"),
        ("TânThành", "PhúMỹ"),
    ],
    "ward_name": [
        ("ViệtKhái", "NguyễnViệtKhái"),
        ("TrựcPhú", "NinhCường"),
        ("ChươngDươngĐộ", "ChươngDương"),
        ("PhiêngCôn", "PhiêngKôn"),
        ("CưYang", "CưJang"),
        ("Cầukho", "CầuKho"),
        ("MườngChanh", "MươngChanh"),
    ],
    "ward_id": [
        ("VNM.39.1.15_1", "ThanhPhú"),
    ],
    "census_city": [
        ("Thanh Hoá", "Thanh Hóa"),
        ("Khánh Hoà", "Khánh Hòa"),
    ],
    "census_ward": [
        ("Qui Hướng", "Quy Hướng"),
        ("Mương Tranh", "Mương Chanh"),
        ("Xốp Cộp", "Sốp Cộp"),
        ("La Tơi", "Ia Tơi"),
        ("La Dom", "Ia Dom"),
        ("La Dal", "Ia Dal"),
        ("La Rong", "Ia Rong"),
        ("La Pal", "Ia Pal"),
        ("Nà Ơt", "Nà Ớt"),
        ("Hòa Tú II", "Hòa Tú 2"),
        ("trấn Phước Cát", "trấn Phước Cát 1"),
        ("Phường Phường Đúc", "Phường Đúc"),
    ],
}

VIETNAM_2019_RULES = NameRules.from_pairs(
    {
        "title": TITLES,
        "survey_title": [(prefix, "") for prefix in SURVEY_TITLES],
        **CORRECTIONS,
    }
)
