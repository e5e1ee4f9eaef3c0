floor(sum(tripduration) / count(*) * 100 + 0.5) / 100
