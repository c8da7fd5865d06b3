SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
