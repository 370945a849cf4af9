import subprocess
import sys

from pyspark import cloudpickle

from tallyworks.llm.encoding import WordEncoder
from tallyworks.llm.hash_filter import BloomFilter
from tallyworks.llm.lattice import Lattice
from tallyworks.llm.lsh_forest import LshForest


def test_executor_classes_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['tallyworks'] = None; pickle.load(sys.stdin.buffer)"
    pickled_classes = cloudpickle.dumps([BloomFilter, Lattice, LshForest, WordEncoder])
    subprocess.run([sys.executable, "-c", script], input=pickled_classes, check=True)
