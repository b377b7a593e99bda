"""tally: Spark-native batch and streaming jobs for counting and scoring text.

Word, bigram and hashtag counts, top-k rankings, lexicon sentiment of hashtags,
hot and cold day detection, sales per country and distinct listeners per track,
plus readers for delimited and fixed-width record lines and a key/value text
sink. Every job is a composition of Spark DataFrame operators.

Layout:

* ``tally.functions`` — column expressions (tokenisers, record parsers);
* ``tally.operators`` — DataFrame-to-DataFrame building blocks;
* ``tally.sources`` — table readers, side files and the key/value text sink;
* ``tally.plans`` — the jobs, as functions of input DataFrames;
* ``tally.queries`` — the jobs bound to the input tables of a folder;
* ``tally.streaming`` — the incremental and streaming jobs.
"""

__version__ = "0.1.0"
