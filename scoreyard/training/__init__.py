"""Model training on DataFrames with finite features and, where present, finite labels.

Every randomized fit takes a seed, because PySpark's default seed varies between processes.
"""
