from volgauge.cli import main

main()
