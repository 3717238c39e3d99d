"""costline.llm: operators for preparing large text corpora for training.

One module per operator. Each takes DataFrames and plain parameters, names the
columns it reads as arguments and leaves every other column alone.
``costline.llm.queries`` applies them to a folder of tables.
"""
