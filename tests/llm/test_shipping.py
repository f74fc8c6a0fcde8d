import subprocess
import sys

from pyspark import cloudpickle

from kerbline.llm.decontamination import ContaminationConfig
from kerbline.llm.jaccard.shingles import SimilarityConfig
from kerbline.llm.language import LanguageModels
from kerbline.llm.main_text import main_text
from kerbline.llm.piece_codec import PieceEncoder
from kerbline.llm.pieces import PieceVocabulary
from kerbline.llm.quality import QualityModel
from kerbline.llm.token_counts import TokenCounter


def test_task_dependencies_unpickle_without_kerbline_installed():
    models = LanguageModels, QualityModel, PieceVocabulary
    pickled = cloudpickle.dumps(
        [
            *models,
            ContaminationConfig,
            SimilarityConfig,
            PieceEncoder,
            TokenCounter,
            main_text,
        ]
    )
    unpickle_script = "import pickle, sys; sys.modules['kerbline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", unpickle_script], input=pickled, check=True)
