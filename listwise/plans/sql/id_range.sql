SELECT range AS id FROM range(1, 1000001)
