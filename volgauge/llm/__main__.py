from volgauge.llm.cli import main

main()
