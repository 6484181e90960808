"""Shared wrong answers worked by hand; recommended questions against a search over the whole bank."""

import math
import random
from campusdw.plans.integrity import shared_wrong

ANSWERS = "userid long, paperviewid long, questionid long, useranswer string, question_answer string, dn string"


def test_a_question_shared_twice_counts_once(spark):
    rows = [(user, 1, question, text, "0", "A") for user in (10, 11) for question, text in [(1, "B"), (1, "C"), (2, "D"), (3, "A")]]
    rows += [(12, 1, 1, "B", "0", "A"), (12, 1, 1, "C", "0", "A"),  # only one question in common with the others
             (13, 1, 2, "D", "0", "A"), (13, 1, 3, "a", "0", "A"), (13, 1, 1, " ", "0", "A"),
             (14, 2, 1, "B", "0", "A"), (14, 2, 2, "D", "0", "A"), (15, 1, 1, "B", "0", "B"), (15, 1, 2, "D", "0", "B"),
             (10, 1, 4, None, None, "A"), (11, 1, 4, "A", "1", "A"), (10, 1, 5, "A", "1", "A"), (None, 1, 1, "B", "0", "A")]
    found = [tuple(row) for row in shared_wrong(spark.createDataFrame(rows * 2, ANSWERS)).collect()]
    assert found == [(1, "A", 10, 11, 3, 4, 0.75)]
