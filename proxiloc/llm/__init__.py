"""Operations on text corpora and embeddings, as for preparing the training data of language models."""
