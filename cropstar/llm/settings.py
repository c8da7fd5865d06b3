"""Settings for the corpus queries and pipeline, read from the Spark configuration and environment variables."""

import logging
import os

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET = "spark.cropstar.pseudonym.secret"
_TRIAL_SECRET = "for trials only"


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's ``PSEUDONYM_SECRET``. If it is unset, log a warning and fall back to an insecure default."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone with this library can undo the pseudonyms.",
            PSEUDONYM_SECRET,
        )
    return (secret or _TRIAL_SECRET).encode()


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
