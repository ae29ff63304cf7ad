"""Feature preprocessing implemented as ``pyspark.ml`` estimators and models.

``fit`` learns from the training data and determines the output columns. The fitted model can
transform other DataFrames, be used in a ``Pipeline``, and be saved and loaded.
"""
