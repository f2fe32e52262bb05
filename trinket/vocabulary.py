"""Constants shared by the catalogue, the trainer and the reports."""

TRAIN = "train"
VAL = "val"
SPLITS = (TRAIN, VAL)

TRAIN_RATIO = 0.8
SEED = 42
BATCH_SIZE = 32

# A training run has a warmup phase at a fixed learning rate, then a tuning phase. Only tuning
# epochs adjust the learning rate and are eligible for the best checkpoint.
WARMUP_PHASE = 1
TUNING_PHASE = 2
EPOCHS = 20
WARMUP_EPOCHS = 5

BEST_MODEL = "best_model"
FINAL_MODEL = "final_model"

# Article types classified as accessories, grouped by product family.
ACCESSORY_TYPES = (
    "Watches",
    "Watch",
    "Sunglasses",
    "Sunglass",
    "Bags",
    "Handbag",
    "Backpack",
    "Clutch",
    "Jewellery",
    "Bracelet",
    "Necklace",
    "Earrings",
    "Ring",
    "Belts",
    "Belt",
    "Scarves",
    "Scarf",
    "Stole",
    "Muffler",
    "Caps",
    "Hat",
    "Cap",
    "Wallets",
    "Wallet",
)

# Strings treated as missing values in exports, matching the pandas default NA values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Dimension of the stored feature vectors for each pretrained backbone.
FEATURE_DIMS = {"resnet": 128, "vit": 48}
